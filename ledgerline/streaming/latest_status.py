"""A table of each operation's current record, maintained from a stream.

Each micro-batch is reduced to the newest record and the number of records of
every operation in it, and ``foreachBatch`` merges that into a
``LatestRecordTable`` under the batch id, so a replayed batch is applied once.
The table itself is all that is kept of earlier batches: no operation stays in
the memory of the stream, and a batch costs the size of its changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline import schemas
from ledgerline.operators.quality import TRANSFER_COLUMNS, latest_operation_status, latest_per_operation
from ledgerline.sinks.store import Manifest, VersionedTable, counting, new_id
from ledgerline.sources import landing
from ledgerline.streaming import loads as stream_loads

CHANGE_COMMIT_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("folder", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("committed_at", T.TimestampNTZType()),
])


class LatestRecordTable:
    """One current row per operation id, kept as a base snapshot plus the
    change batches appended since.

    A micro-batch writes one row per operation in it (its newest record there,
    and how many there were) into a folder of its own and commits it with a
    manifest row, so its cost follows the size of the change, not of the
    table. Reading takes, per id, the newest record and the sum of the counts
    over base and changes. Every ``compact_every`` batches the
    current view is published as a new base version, which bounds the
    number of change folders a reader merges.
    """

    def __init__(self, spark: SparkSession, path: str, compact_every: int = 20):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = T.StructType(list(schemas.TRANSACTIONS_SCHEMA.fields) + [
            T.StructField("src_file", T.StringType()),
            T.StructField("src_version", T.LongType()),
            T.StructField("landed_at", T.TimestampNTZType()),
            T.StructField("records", T.LongType()),
        ])
        self.base = VersionedTable(spark, f"{self.path}/base", self.schema)
        self.changes = Manifest(spark, f"{self.path}/_changes", CHANGE_COMMIT_SCHEMA)
        self.compact_every = compact_every

    def _base_through(self) -> int:
        cur = self.base.current()
        return -1 if cur is None else int(cur["through_batch"])

    def applied(self, batch_id: int) -> bool:
        return self.changes.read().where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def _pending(self) -> list:
        through = self._base_through()
        return self.changes.read().where(F.col("batch_id") > through).select("batch_id", "folder").collect()

    def read(self) -> DataFrame:
        """The current row of every operation id."""
        rows = self.base.read()
        folders = [r["folder"] for r in self._pending()]
        if not folders:
            return rows
        changes = self.spark.read.schema(self.schema).parquet(*folders)
        return latest_per_operation(rows.unionByName(changes), F.sum("records"))

    def apply(self, changed: DataFrame, batch_id: int) -> None:
        """Merge in one micro-batch (once per batch id): the newest record of
        each operation in it, with its number of records there."""
        if self.applied(batch_id):
            return
        folder = f"{self.path}/changes/batch={batch_id:012d}-{new_id()}"
        obs = Observation(f"latest_{batch_id}_{new_id().replace('-', '_')}")
        out = changed.select(*self.schema.fieldNames())
        with counting(self.spark):
            out.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(folder)
        self.changes.append({"batch_id": batch_id, "folder": folder,
                             "rows": obs.get["n"],
                             "committed_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)})
        if len(self._pending()) >= self.compact_every:
            self.compact()

    def compact(self) -> None:
        """Publish the current view as the new base; later readers skip the
        change folders it covers (the base records the last batch id)."""
        pending = self._pending()
        if not pending:
            return
        through = max(r["batch_id"] for r in pending)
        self.base.publish(self.read(), through_batch=through)


def latest_table(spark: SparkSession, path: str) -> LatestRecordTable:
    return LatestRecordTable(spark, path)


def start_latest_status_stream(spark: SparkSession, records: DataFrame, table_path: str,
                               checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """``records`` is a streaming DataFrame with the twelve transfer columns
    (nine record columns plus src_file, src_version, landed_at)."""
    table = latest_table(spark, table_path)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        table.apply(latest_operation_status(batch), batch_id)

    w = records.writeStream.foreachBatch(upsert_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def transfer_records_stream(spark: SparkSession, landing_root: str, objects: DataFrame) -> DataFrame:
    """Transaction records as their files land, with lineage columns.

    Files sit at ``<landing_root>/<version_id>/<object key>``: one folder per
    object version, named by the bucket's version id. The object key and the
    version come from the path; the arrival time comes from the bucket's
    version listing ``objects`` through a stream-static join.
    """
    from ledgerline.sources.landing import object_key_of, root_pattern

    stream = stream_loads.landing_stream(
        spark, landing_root, schemas.TRANSACTIONS_SCHEMA, landing.TRANSACTION_FILE_GLOB,
        landing.TRANSACTION_FILE_PATTERN, with_path=True,
    )
    path = F.col("_path")
    version = F.regexp_extract(path, root_pattern(landing_root) + r"/([0-9]+)/", 1).cast("long")
    arrivals = objects.select(F.col("version_id").alias("src_version"), F.col("last_modified").alias("landed_at"))
    return (
        stream.withColumn("src_file", object_key_of(path, landing_root, True))
        .withColumn("src_version", version)
        .drop("_path")
        .join(arrivals, "src_version", "left")
        .select(*TRANSFER_COLUMNS)
    )
