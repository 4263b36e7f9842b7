"""Storage layouts: hash-bucketed, sorted staging tables and sorted copies.

Bucketing records (buckets, columns, sort columns) in the catalog, so later
joins or aggregations on the bucket columns can skip a shuffle and Parquet
min/max statistics of sorted files let time filters skip row groups.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ledgerline.sinks.store import VersionedTable, new_id


def _drop_external(spark, table_name: str) -> None:
    """Forget an external table's catalog entry (its files stay); refuse to
    drop a managed table, which would delete its data."""
    if not spark.catalog.tableExists(table_name):
        return
    kind = spark.catalog.getTable(table_name).tableType
    if str(kind).upper() != "EXTERNAL":
        raise ValueError(f"{table_name} is a {kind} table; only external tables are re-pointed")
    spark.sql(f"DROP TABLE {table_name}")


def bucket_count(rows: int, rows_per_bucket: int = 4_000_000, least: int = 16) -> int:
    """Buckets for a table of so many rows. Always a power of two times
    ``least``, so that tables of different sizes still join bucket by bucket."""
    buckets = least
    while buckets * rows_per_bucket < rows:
        buckets *= 2
    return buckets


def write_bucketed(df: DataFrame, table_name: str, path: str, buckets: int | None,
                   bucket_cols: list[str], sort_cols: list[str] | None = None,
                   files_per_bucket: int = 1) -> str:
    """Store ``df`` hashed into ``buckets`` buckets on ``bucket_cols``, sorted
    within each bucket, as a new version folder under ``path``, and point the
    catalog table ``table_name`` at it; returns the folder.

    Earlier versions stay where they are (nothing is deleted). Rows are first
    shuffled on the bucket columns into ``buckets x files_per_bucket``
    partitions. Spark's bucket id is the same Murmur3 hash modulo
    ``buckets``, so every partition holds rows of exactly one bucket and each
    task writes one sorted file. Without ``buckets``, their number follows the
    rows, which are counted first; ``files_per_bucket`` splits them further.
    """
    buckets = buckets or bucket_count(df.count())
    folder = f"{path.rstrip('/')}/version={new_id()}"
    out = df.repartition(buckets * max(1, files_per_bucket), *bucket_cols)
    w = out.write.mode("errorifexists").format("parquet").option("path", folder).bucketBy(buckets, *bucket_cols)
    if sort_cols:
        w = w.sortBy(*sort_cols)
    # Readers keep the old table until the new one is complete.
    new_table = f"{table_name}_{uuid.uuid4().hex[:8]}"
    w.saveAsTable(new_table)
    _drop_external(df.sparkSession, table_name)
    df.sparkSession.sql(f"ALTER TABLE {new_table} RENAME TO {table_name}")
    return folder


def rebuild_sorted_copy(df: DataFrame, target: VersionedTable, columns: list[str],
                        keys: list[str], partitions: int | None = None) -> str:
    """Publish a new version of ``target``: the chosen columns of ``df``,
    hash-distributed on ``keys`` and sorted by them within each file. Without
    ``partitions``, the number of files follows the size of the data. The
    previous copy stays current until the new one is complete."""
    rows = df.select(*columns)
    spread = rows.repartition(partitions, *keys) if partitions else rows.hint("rebalance", *keys)
    return target.publish(spread.sortWithinPartitions(*keys))
