"""Store the clean operations that reports share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.cleaning import CLEAN_SCHEMA, clean_operations
from ledgerline.sinks.store import VersionedTable


def operations_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, CLEAN_SCHEMA)


def rebuild_clean_operations(transfers: DataFrame, path: str) -> str:
    """Replace the stored table as a whole; returns its new version. Reports
    read the previous one until then."""
    return operations_table(transfers.sparkSession, path).publish(clean_operations(transfers))
