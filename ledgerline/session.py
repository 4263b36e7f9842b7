"""Session helpers: a configured builder and lineage cuts for reused results."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: adaptive execution (runtime broadcast of
# small aggregates, skew splitting, partition coalescing), zone-free times
# and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def builder(app_name: str = "ledgerline", master: str | None = None, conf: dict | None = None):
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b


_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def share_listing(spark: SparkSession) -> None:
    """Let a task list many folders. Spark starts one task per folder unless
    the session says otherwise, and in an archive with a folder per arrival
    starting them takes far longer than listing. A value of the session's own stays."""
    if spark.conf.get(_LISTING_TASKS, None) is None:
        spark.conf.set(_LISTING_TASKS, str(2 * spark.sparkContext.defaultParallelism))


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    return spark.sparkContext.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small intermediate once so that every branch of a plan that
    uses it reads the stored result instead of recomputing its lineage.

    With a checkpoint folder configured the result is checkpointed there
    (reliable storage that survives executor loss); otherwise it is
    persisted to memory and disk, which Spark recomputes from lineage if an
    executor is lost.
    """
    if checkpoint_dir(df.sparkSession) is not None:
        return df.checkpoint(eager=True)
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df.count()
    return df
