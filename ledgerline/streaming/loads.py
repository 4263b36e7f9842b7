"""Continuous loads of landing files into staging."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline import schemas
from ledgerline.jobs import loads
from ledgerline.operators import validation
from ledgerline.session import share_listing
from ledgerline.sinks.store import StagingTable
from ledgerline.sources import landing

# foreachBatch functions run on the driver; one lock per process keeps
# writers of the same tables from interleaving their commits.
WRITE_LOCK = threading.RLock()


def landing_stream(spark: SparkSession, landing_root: str, schema: T.StructType, glob: str,
                   name_pattern: str | None, max_files_per_trigger: int | None = None,
                   with_path: bool = False) -> DataFrame:
    """Typed rows of files appearing under ``landing_root`` (with ``_path``,
    the file's path, if asked)."""
    share_listing(spark)  # the stream lists the whole folder on each start
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField("_corrupt_record", T.StringType())])
    reader = spark.readStream.schema(with_corrupt).options(**landing.CSV_OPTIONS)
    reader = reader.option("columnNameOfCorruptRecord", "_corrupt_record")
    reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.csv(landing_root)
    if name_pattern:
        df = df.where(F.col("_metadata.file_name").rlike(name_pattern))
    extra = [F.col("_metadata.file_path").alias("_path")] if with_path else []
    return df.select(*schema.fieldNames(), F.col("_corrupt_record").isNotNull().alias(landing.MALFORMED), *extra)


def batch_load_id(query_name: str, batch_id: int) -> str:
    return f"{query_name}-{batch_id:012d}"


def _already_committed(table: StagingTable, load_id: str) -> bool:
    """Whether any attempt of this micro-batch committed (attempts are
    committed as ``<load_id>-<attempt id>``, empty batches as ``<load_id>``)."""
    return any(i == load_id or i.startswith(load_id + "-") for i in table.committed_ids())


def stage_batch(table: StagingTable, validate, table_name: str, query_name: str,
                after: Callable[[], None] | None = None):
    """foreachBatch function: validate and append one micro-batch, once."""

    def run(df: DataFrame, batch_id: int) -> None:
        load_id = batch_load_id(query_name, batch_id)
        with WRITE_LOCK:
            if not _already_committed(table, load_id):
                # A replayed batch may find an uncommitted folder of an
                # earlier attempt; write under a fresh suffix instead.
                attempt = f"{load_id}-{loads.new_id()}"
                report = loads.load_rows(df, table, validate, table_name, use_cursor=False, load_id=attempt)
                if report["load_id"] is None:
                    table.commit(load_id, rows_read=0, rows_appended=0, rows_rejected=0, rows_not_newer=0)
            if after is not None:
                after()

    return run


def start_transactions_stream(spark: SparkSession, landing_root: str, staging_root: str,
                              checkpoint: str, available_now: bool = True,
                              after: Callable[[], None] | None = None,
                              query_name: str = "transactions") -> StreamingQuery:
    """Validate and append each new transaction file to staging."""
    table = loads.transactions_table(spark, staging_root)
    stream = landing_stream(spark, landing_root, schemas.TRANSACTIONS_SCHEMA,
                            landing.TRANSACTION_FILE_GLOB, landing.TRANSACTION_FILE_PATTERN)
    w = stream.writeStream.foreachBatch(
        stage_batch(table, validation.validate_transactions, "staging.transactions", query_name, after)
    ).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def start_currencies_stream(spark: SparkSession, landing_root: str, staging_root: str,
                            checkpoint: str, available_now: bool = True,
                            after: Callable[[], None] | None = None,
                            query_name: str = "currencies") -> StreamingQuery:
    """Validate and append each new rates file to staging."""
    table = loads.currencies_table(spark, staging_root)
    stream = landing_stream(spark, landing_root, schemas.CURRENCIES_SCHEMA, landing.RATES_FILE_NAME, None)
    w = stream.writeStream.foreachBatch(
        stage_batch(table, validation.validate_currencies, "staging.currencies", query_name, after)
    ).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()
