"""Header-less CSV export for bulk loaders, and reading it back.

Dialect: comma separated; a field holding a comma, a single quote or a line
break is enclosed in single quotes with inner quotes doubled; empty text is
written as '' and NULL as an empty unenclosed field; white space is kept;
times carry microseconds. Spark writes one file per partition in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.sources.landing import CSV_OPTIONS

WRITE_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": "'",
    "escape": "'",
    "emptyValue": "''",
    "nullValue": "",
    "quoteAll": "false",
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


def export_csv(df: DataFrame, path: str, order_by: list[str] | None = None,
               files: int | None = None) -> None:
    """Write ``df`` as header-less CSV files under ``path``.

    With ``order_by``, rows are range-partitioned and sorted on those
    columns, so files hold consecutive key ranges and are sorted inside;
    reading part files in name order yields load order. Without ``files``,
    small ranges are merged into files of a sensible size.
    """
    out = df
    if order_by:
        spread = df.repartitionByRange(files, *order_by) if files else df.repartitionByRange(*order_by)
        out = spread.sortWithinPartitions(*order_by)
    out.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)


def read_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export folder back with its schema."""
    opts = dict(CSV_OPTIONS)
    opts["header"] = "false"
    opts["timestampNTZFormat"] = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    return spark.read.schema(schema).options(**opts).csv(path)
