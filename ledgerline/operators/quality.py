"""Data-quality reports over the raw transaction feed, the quotes and the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions import account_category, day_of, is_valid_account
from ledgerline.operators import validation
from ledgerline.sources.landing import TRANSACTION_FILE_PATTERN, last_segment

TRANSFER_COLUMNS = schemas.TRANSACTION_COLUMNS + schemas.LINEAGE_COLUMNS

# Order that decides an operation's current record: later event time, later
# arrival, greater file version, then the remaining columns in table order
# (NULL lowest, text by code point) so that the choice is deterministic.
LATEST_RECORD_ORDER = [
    "transaction_dt",
    "landed_at",
    "src_version",
    "account_number_from",
    "account_number_to",
    "currency_code",
    "country",
    "status",
    "transaction_type",
    "amount",
    "src_file",
]


def latest_record() -> F.Column:
    """The newest record of a group that is keyed by operation id, as a struct
    of all other columns. The struct is its own order, so each record travels
    once; Spark orders NULL struct fields lowest."""
    return F.max(F.struct(*LATEST_RECORD_ORDER))


def latest_per_operation(records: DataFrame, count: F.Column) -> DataFrame:
    """The newest record of every operation id, with ``count`` as its records."""
    newest = records.groupBy("operation_id").agg(latest_record().alias("r"), count.alias("records"))
    return newest.select(*[F.col(c if c == "operation_id" else "r." + c).alias(c) for c in TRANSFER_COLUMNS], "records")


def latest_operation_status(transfers: DataFrame) -> DataFrame:
    """One current record per non-NULL operation id, with its record count.

    A single aggregation keyed by operation id; the newest record is found
    map-side first, so an id with very many records costs one partial row per task.
    """
    return latest_per_operation(transfers.where(F.col("operation_id").isNotNull()), F.count(F.lit(1)))


def duplicate_operations(transfers: DataFrame) -> DataFrame:
    """Operation ids recorded more than once: status updates and re-sends
    versus exact copies.

    Exact copies are first collapsed by grouping on all twelve columns (NULLs
    group together), so the per-id stage works on distinct records. Statuses
    and versions are gathered as sets, which are short for one id: counting them
    with count_distinct would send every record three times.
    """
    distinct_records = (
        transfers.where(F.col("operation_id").isNotNull())
        .groupBy(*TRANSFER_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    per_id = distinct_records.groupBy("operation_id").agg(
        F.sum("copies").cast("long").alias("records"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.size(F.collect_set("status")).cast("long").alias("distinct_statuses"),
        F.size(F.collect_set("src_version")).cast("long").alias("versions"),
        F.min("transaction_dt").alias("first_transaction_dt"),
        F.max("transaction_dt").alias("last_transaction_dt"),
        latest_record().getField("status").alias("final_status"),
    )
    return per_id.where(F.col("records") > 1).select(
        "operation_id",
        "records",
        "distinct_rows",
        (F.col("records") - F.col("distinct_rows")).alias("exact_copies"),
        "distinct_statuses",
        "versions",
        "first_transaction_dt",
        "last_transaction_dt",
        "final_status",
    )


def resent_records(transfers: DataFrame) -> DataFrame:
    """Records (equal in the nine record columns) delivered in two or more
    file versions."""
    return (
        transfers.groupBy(*schemas.TRANSACTION_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("src_version").alias("versions"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .where(F.col("versions") >= 2)
    )


def daily_status_counts(transfers: DataFrame) -> DataFrame:
    """Records and distinct operations per event day and raw status."""
    return (
        transfers.where(F.col("transaction_dt").isNotNull())
        .groupBy(day_of("transaction_dt").alias("date_update"), "status")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("operation_id").alias("operations"),
        )
    )


def account_filter_report(transfers: DataFrame,
                          status: str = schemas.COMPLETED_STATUS) -> DataFrame:
    """Completed transactions the mart drops for an account, per day and
    reason ('from_<category>' when the sender fails, else 'to_<category>')."""
    done = transfers.where(F.col("transaction_dt").isNotNull() & (F.col("status") == F.lit(status)))
    sender_ok = is_valid_account("account_number_from")
    recipient_ok = is_valid_account("account_number_to")
    reason = F.when(
        ~sender_ok, F.concat(F.lit("from_"), account_category("account_number_from"))
    ).otherwise(F.concat(F.lit("to_"), account_category("account_number_to")))
    return (
        done.where(~(sender_ok & recipient_ok))
        .groupBy(day_of("transaction_dt").alias("date_update"), reason.alias("reason"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def mart_duplicate_keys(mart: DataFrame) -> DataFrame:
    """Mart keys stored more than once (NULL currencies equal)."""
    return (
        mart.groupBy(*schemas.MART_KEYS)
        .agg(
            F.count(F.lit(1)).alias("stored_rows"),
            F.count_distinct(F.struct(*schemas.MART_COLUMNS)).alias("distinct_versions"),
        )
        .where(F.col("stored_rows") >= 2)
    )


def file_load_audit(objects: DataFrame, transfers: DataFrame) -> DataFrame:
    """Per transaction-file version: rows, rejects, time range, late rows.

    Rows are first reduced to one row per (file version, event day); the join
    to the object listing then works on those small partials.
    """
    versions = objects.where(last_segment(F.col("object_key")).rlike(TRANSACTION_FILE_PATTERN))
    checked = validation.validate_transactions(transfers)
    partial = checked.groupBy("src_version", day_of("transaction_dt").alias("event_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(validation.REASON).isNotNull()).alias("rows_rejected"),
        F.min("transaction_dt").alias("min_transaction_dt"),
        F.max("transaction_dt").alias("max_transaction_dt"),
    )
    joined = versions.join(partial, versions.version_id == partial.src_version, "left")
    late = F.datediff(F.to_date("last_modified"), F.col("event_day")) >= 2
    audit = joined.groupBy("version_id", "object_key", "last_modified").agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("rows_rejected"), F.lit(0)).cast("long").alias("rows_rejected"),
        F.min("min_transaction_dt").alias("min_transaction_dt"),
        F.max("max_transaction_dt").alias("max_transaction_dt"),
        F.coalesce(F.sum(F.when(late, F.col("rows"))), F.lit(0)).cast("long").alias("late_rows"),
    )
    return audit.withColumn("header_only", F.col("rows") == 0)


def arrival_lag_profile(transfers: DataFrame) -> DataFrame:
    """Accepted rows per arrival day and lag in days between the event day
    and the arrival day, with distinct operations and how many of the rows
    are repeats of a record delivered earlier (same nine record columns,
    earlier arrival).

    Shows how late records arrive and therefore what a daily load cursor
    drops or a catch-up must replay. Copies are first collapsed map-side to
    one row per (record, arrival time); the window that finds a record's
    first arrival then sees at most one row per arrival of that record.
    """
    from pyspark.sql import Window

    per_arrival = (
        validation.accepted_transactions(transfers)
        .groupBy(*schemas.TRANSACTION_COLUMNS, "landed_at")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    first = F.min("landed_at").over(Window.partitionBy(*schemas.TRANSACTION_COLUMNS))
    return (
        per_arrival.withColumn("first_landed_at", first)
        .groupBy(
            F.to_date("landed_at").alias("arrival_date"),
            F.datediff(F.to_date("landed_at"), F.to_date("transaction_dt")).alias("lag_days"),
        )
        .agg(
            F.sum("copies").cast("long").alias("rows"),
            F.count_distinct("operation_id").alias("operations"),
            F.sum(F.when(F.col("landed_at") > F.col("first_landed_at"), F.col("copies")).otherwise(0))
            .cast("long").alias("redelivered_rows"),
        )
    )


def repeated_keys(clustered: DataFrame) -> DataFrame:
    """Operations staged more than once for the same time, with their rows.

    On a table that is bucketed by these two columns, every bucket is counted
    where it lies, without a shuffle.
    """
    return clustered.groupBy("transaction_dt", "operation_id").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
