"""Read the raw and managed tables kept as Parquet under one folder.

Each table is ``<root>/<name>.parquet``. Reads are lazy; Catalyst prunes the
columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRANSFERS = "transfers"
FX_QUOTES = "fx_quotes"
LANDING_OBJECTS = "landing_objects"
METRICS_MART = "metrics_mart"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def transfers(spark: SparkSession, root: str) -> DataFrame:
    """Landed transaction records with their file version and arrival time."""
    return read_table(spark, root, TRANSFERS)


def fx_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Landed exchange-rate quotes with their file version and arrival time."""
    return read_table(spark, root, FX_QUOTES)


def landing_objects(spark: SparkSession, root: str) -> DataFrame:
    """Version history of the landing bucket."""
    return read_table(spark, root, LANDING_OBJECTS)


def metrics_mart(spark: SparkSession, root: str) -> DataFrame:
    """The mart as an earlier refresh left it."""
    return read_table(spark, root, METRICS_MART)
