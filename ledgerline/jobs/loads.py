"""Incremental loads from landing CSV files into the staging tables.

One load is one Spark job: read the files with a fixed schema, apply the
staging rules, keep accepted rows strictly later than the load cursor, and
write staged and rejected rows into the load's own folder; the load counts
once its manifest row is appended (see ``sinks.store``). Counts come from an
``Observation`` on the same pass, so the files are parsed once. Only the
cursor (one value) and the counts reach the driver.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions import timestamp_ntz
from ledgerline.operators import validation
from ledgerline.operators.joins import bounded_broadcast
from ledgerline.session import materialize
from ledgerline.sinks.store import OUTCOME, REJECTED, STAGED, StagingTable, counting, new_id
from ledgerline.sources import landing

log = logging.getLogger(__name__)

#: New files that a load names to the reader one by one.
MAX_NAMED_FILES = 10_000

def transactions_table(spark: SparkSession, staging_root: str) -> StagingTable:
    return StagingTable(spark, f"{staging_root.rstrip('/')}/transactions",
                        schemas.TRANSACTIONS_SCHEMA, schemas.TRANSACTION_CURSOR)


def currencies_table(spark: SparkSession, staging_root: str) -> StagingTable:
    return StagingTable(spark, f"{staging_root.rstrip('/')}/currencies",
                        schemas.CURRENCIES_SCHEMA, schemas.CURRENCY_CURSOR)


def load_rows(source: DataFrame, table: StagingTable, validate, table_name: str,
              use_cursor: bool = True, load_id: str | None = None, files: list | DataFrame | None = None,
              whole_history: bool = False, arrival: str | None = None) -> dict:
    """Validate ``source`` and append what is new to ``table``.

    ``source`` has the table's columns. ``files`` lists the landing files it
    was read from; they are stored with the load, so that no later load reads them.
    ``arrival`` names the arrival folder they came in; a load of one is always
    committed, so that its counts can be read from the manifest.
    With ``whole_history`` the source repeats what earlier versions of it held,
    and rejected rows that are in quarantine already are not added again.
    Returns rows read, rejected, not newer than the cursor and appended, the
    cursor before and after, and whether anything was staged. Without
    ``use_cursor`` every accepted row is appended (streaming loads, where
    each file is processed exactly once).
    """
    cursor = table.cursor() if use_cursor else None
    time_col = F.col(table.cursor_col)
    checked = validate(source)
    if landing.MALFORMED in source.columns:
        # A field that did not parse (read as NULL) rejects an otherwise
        # accepted row instead of staging a silent NULL.
        malformed = F.when(F.col(landing.MALFORMED), F.lit("malformed_row"))
        checked = checked.withColumn(validation.REASON, F.coalesce(F.col(validation.REASON), malformed))
    is_rejected = F.col(validation.REASON).isNotNull()
    newer = F.lit(True) if cursor is None else (time_col > timestamp_ntz(cursor))
    kept = F.lit(True)
    if whole_history:
        same = F.xxhash64(*(F.struct(F.col(c)) for c in table.schema.fieldNames()))
        known = table.quarantine().select(same.alias("_row")).distinct().withColumn("_known", F.lit(True))
        checked = checked.withColumn("_row", same).join(known, "_row", "left")
        kept = F.col("_known").isNull()
    outcome = F.when(is_rejected, F.when(kept, F.lit(REJECTED))).when(newer, F.lit(STAGED))
    tagged = checked.withColumn(OUTCOME, outcome)
    obs = Observation(f"load_{table_name.replace('.', '_')}")
    watched = tagged.observe(
        obs,
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(is_rejected).alias("rows_rejected"),
        F.count_if(~is_rejected & F.col(OUTCOME).isNull()).alias("rows_not_newer"),
        F.count_if(F.col(OUTCOME) == STAGED).alias("rows_appended"),
        F.count_if(F.col(OUTCOME) == REJECTED).alias("rows_quarantined"),
        F.max(F.when(F.col(OUTCOME) == STAGED, time_col)).alias("cursor_max"),
    )
    load_id = load_id or new_id()
    with counting(table.spark):
        table.write_load(watched.where(F.col(OUTCOME).isNotNull()), load_id)
    stats = obs.get
    appended = stats["rows_appended"]
    committed = appended or stats["rows_quarantined"] or (files or arrival) and stats["rows_read"]
    if committed:
        if isinstance(files, DataFrame):
            table.write_files(files, load_id)
        table.commit(
            load_id,
            rows_read=stats["rows_read"],
            rows_rejected=stats["rows_rejected"],
            rows_not_newer=stats["rows_not_newer"],
            rows_appended=appended,
            rows_quarantined=stats["rows_quarantined"],
            cursor_before=cursor,
            cursor_max=stats["cursor_max"] if appended else cursor,
            files=None if isinstance(files, DataFrame) else files,
            arrival=arrival,
        )
    cursor_after = stats["cursor_max"] if appended and (cursor is None or stats["cursor_max"] > cursor) else cursor
    report = {
        "table_name": table_name,
        "rows_read": stats["rows_read"],
        "rows_rejected": stats["rows_rejected"],
        "rows_not_newer": stats["rows_not_newer"],
        "rows_appended": appended,
        "cursor_before": cursor,
        "cursor_after": cursor_after,
        "wrote": appended > 0,
        "load_id": load_id if committed else None,
    }
    log.info("load %s", report)
    return report


def new_files(table: StagingTable, path: str, glob: str, name_pattern: str | None = None) -> list[tuple] | DataFrame:
    """Landing files (path, size, time) that no committed load has read.

    Up to ``MAX_NAMED_FILES`` of them are a list, which spares the reader all
    other files. More of them in a folder that was never loaded from stay a
    table, so that no long list passes through the driver.
    """
    files = landing.list_folder(table.spark, path, glob).withColumn("modified_us", F.unix_micros("modified"))
    if name_pattern:
        files = files.where(landing.last_segment(F.col("path")).rlike(name_pattern))
    key = ["path", "size_bytes", "modified_us"]
    new = files.join(table.loaded_files(), key, "left_anti")
    some = new.select(key).limit(MAX_NAMED_FILES + 1).collect()
    if len(some) > MAX_NAMED_FILES:
        new = materialize(new)
        if files.join(table.loaded_files(), key, "left_semi").isEmpty():
            return new
        some = new.select(key).collect()
    return [tuple(r) for r in some]


def _nothing_new(table: StagingTable, table_name: str) -> dict:
    cursor = table.cursor()
    return {"table_name": table_name, "rows_read": 0, "rows_rejected": 0, "rows_not_newer": 0, "rows_appended": 0,
            "cursor_before": cursor, "cursor_after": cursor, "wrote": False, "load_id": None}


def load_currencies(spark: SparkSession, rates_file: str, staging_root: str, arrival: str | None = None) -> dict:
    """Append quotes from one version of the rates file newer than the cursor.

    The rates file holds the whole quote history and is replaced every day,
    so only its current version is read, and only once.
    """
    table = currencies_table(spark, staging_root)
    files = new_files(table, rates_file, "*.csv")
    if not files:
        return _nothing_new(table, "staging.currencies")
    source = landing.read_landing_csv(
        spark, rates_file, schemas.CURRENCIES_SCHEMA, "*.csv", None, arrivals=False
    ).drop("source_file")
    return load_rows(source, table, validation.validate_currencies, "staging.currencies", files=files, whole_history=True, arrival=arrival)


def load_transactions(spark: SparkSession, landing_root: str, staging_root: str,
                      arrivals: bool = True, only_new_files: bool = True, arrival: str | None = None) -> dict:
    """Append transaction rows from every landing transaction file.

    Files are selected by name (``transactions_batch_<n>.csv``); the rates
    file, partial uploads and notes are never parsed. Each commit lists the
    files it read, and with ``only_new_files`` those are not read again; their
    times say nothing about what is new, since copies and slow uploads keep
    older ones.
    """
    table = transactions_table(spark, staging_root)
    files = paths = only = None
    splittable = "auto"
    if only_new_files:
        files = new_files(table, landing_root, landing.TRANSACTION_FILE_GLOB, landing.TRANSACTION_FILE_PATTERN)
        if not files:
            return _nothing_new(table, "staging.transactions")
        if isinstance(files, DataFrame):
            only = bounded_broadcast(files)
        else:
            paths = [f[0] for f in files]
            splittable = landing.worth_splitting(spark, max(f[1] for f in files))
    source = landing.read_landing_csv(
        spark, landing_root, schemas.TRANSACTIONS_SCHEMA, landing.TRANSACTION_FILE_GLOB,
        landing.TRANSACTION_FILE_PATTERN, arrivals, splittable=splittable,
        paths=paths, only=only,
    ).drop("source_file")
    return load_rows(source, table, validation.validate_transactions, "staging.transactions", files=files, arrival=arrival)
