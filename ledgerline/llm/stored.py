"""Intermediate tables written once and read by several later steps."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Tables of up to so many narrow rows may be sent to all tasks.
BROADCAST_ROWS = 1_000_000


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    A local session without one gets a new temporary folder; on a cluster a
    missing setting is an error, since executors do not share local disks.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-"))
    return context.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and return it as a table.

    Later readers prune its columns, and a lost executor costs a re-read
    instead of recomputing the lineage.
    """
    path = f"{shared_folder(df.sparkSession)}/{uuid.uuid4().hex}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_few(df: DataFrame) -> DataFrame:
    """Store a table of narrow rows for a join. It is broadcast if it has few
    rows; beyond that, both sides of the join are shuffled."""
    rows = stored(df)
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows
