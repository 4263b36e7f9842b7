"""Streaming loads and the latest-status table on small files written by the
test (all records made up for the test), with a stop and restart."""

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas
from ledgerline.jobs import loads
from ledgerline.streaming import latest_status
from ledgerline.streaming import loads as stream_loads
from tests.test_loads import tx_line, write


def test_stream_load_survives_restart_without_duplicates(spark, workdir):
    root, staging, ckpt = (os.path.join(workdir, x) for x in ("landing", "staging", "ckpt"))
    write(f"{root}/101/landing/shard=000/transactions_batch_0.csv",
          [tx_line("a", "2026-02-01 10:00:00"), tx_line("a", "2026-02-01 10:00:00"), tx_line("", "2026-02-01 11:00:00")])
    stream_loads.start_transactions_stream(spark, root, staging, ckpt).awaitTermination()
    # Stopped; a later file version lands in its own folder; started again.
    write(f"{root}/102/landing/shard=000/transactions_batch_0.csv",
          [tx_line("b", "2026-01-30 09:00:00"), tx_line("c", "2026-02-02 09:00:00")])
    stream_loads.start_transactions_stream(spark, root, staging, ckpt).awaitTermination()
    stream_loads.start_transactions_stream(spark, root, staging, ckpt).awaitTermination()
    table = loads.transactions_table(spark, staging)
    assert sorted(r[0] for r in table.read().select("operation_id").collect()) == ["a", "a", "b", "c"]
    assert [r[0] for r in table.quarantine().select("reject_reason").collect()] == ["null_operation_id"]


def test_stream_lists_many_arrival_folders_in_few_tasks(spark, workdir):
    root, staging, ckpt = (os.path.join(workdir, x) for x in ("landing", "staging", "ckpt"))
    for version in range(40):
        write(f"{root}/{version}/landing/transactions_batch_0.csv", [tx_line(f"o{version}", "2026-02-01 10:00:00")])
    status, seen = spark.sparkContext.statusTracker(), set(spark.sparkContext.statusTracker().getJobIdsForGroup())
    stream_loads.landing_stream(spark, root, schemas.TRANSACTIONS_SCHEMA, "*.csv", None)
    listing = [status.getStageInfo(s) for j in set(status.getJobIdsForGroup()) - seen for s in status.getJobInfo(j).stageIds]
    assert listing and max(s.numTasks for s in listing) < 40
    stream_loads.start_transactions_stream(spark, root, staging, ckpt).awaitTermination()
    assert loads.transactions_table(spark, staging).read().count() == 40


def test_replayed_micro_batch_is_applied_once(spark, workdir):
    staging = os.path.join(workdir, "staging")
    table = loads.transactions_table(spark, staging)
    run = stream_loads.stage_batch(table, loads.validation.validate_transactions, "staging.transactions", "q")
    from tests import fixtures as fx

    batch = fx.transactions(spark)
    run(batch, 7)
    run(batch, 7)  # the same batch id again, as after a failure
    assert table.read().count() == batch.count()


def test_latest_status_stream_keeps_newest_record(spark, workdir):
    root, path, ckpt = (os.path.join(workdir, x) for x in ("landing", "latest", "ckpt"))
    objects = spark.createDataFrame(
        [(11, "landing/transactions_batch_0.csv", 10, None, "e"), (12, "landing/transactions_batch_0.csv", 10, None, "f")],
        "version_id long, object_key string, size_bytes long, last_modified string, etag string",
    ).withColumn("last_modified", F.when(F.col("version_id") == 11, F.lit("2026-02-02 02:00:00"))
                 .otherwise(F.lit("2026-02-03 02:00:00")).cast("timestamp_ntz"))
    write(f"{root}/11/landing/transactions_batch_0.csv",
          [tx_line("a", "2026-02-01 10:00:00", status="queued"), tx_line("b", "2026-02-01 10:00:00")])
    records = latest_status.transfer_records_stream(spark, root, objects)
    latest_status.start_latest_status_stream(spark, records, path, ckpt).awaitTermination()
    write(f"{root}/12/landing/transactions_batch_0.csv",
          [tx_line("a", "2026-02-01 10:00:00", status="done"), tx_line("a", "2026-01-31 10:00:00", status="zzz")])
    records = latest_status.transfer_records_stream(spark, root, objects)
    latest_status.start_latest_status_stream(spark, records, path, ckpt).awaitTermination()
    got = {r["operation_id"]: (r["status"], r["records"], r["src_version"])
           for r in latest_status.latest_table(spark, path).read().collect()}
    # Same event time: the later arrival wins; an older event never does.
    assert got == {"a": ("done", 3, 12), "b": ("done", 1, 11)}
    table = latest_status.latest_table(spark, path)
    assert isinstance(table.schema, T.StructType)
    table.compact()
    again = {r["operation_id"]: (r["status"], r["records"], r["src_version"]) for r in table.read().collect()}
    assert again == got and table._pending() == []


def test_latest_status_stream_holds_no_operation_in_memory(spark, workdir):
    root, path, ckpt = (os.path.join(workdir, x) for x in ("landing", "latest", "ckpt"))
    objects = spark.sql("SELECT id AS version_id, TIMESTAMP_NTZ'2026-02-09 00:00:00' AS last_modified FROM range(10)")
    table = latest_status.latest_table(spark, path)
    for version, status in enumerate(("queued", "done", "sent")):
        # The last file holds an older record, after the table was compacted.
        time = "2026-02-01 10:00:00" if status == "sent" else f"2026-02-0{version + 2} 10:00:00"
        write(f"{root}/{version}/landing/transactions_batch_0.csv", [tx_line("a", time, status=status)] * 2)
        records = latest_status.transfer_records_stream(spark, root, objects)
        latest_status.start_latest_status_stream(spark, records, path, ckpt).awaitTermination()
        if status == "done":
            table.compact()
    assert [(r["status"], r["records"], r["src_version"]) for r in table.read().collect()] == [("done", 6, 1)]
    assert not os.path.exists(f"{ckpt}/state")


def test_staged_files_are_compressed_well(spark, workdir):
    from tests import fixtures as fx

    loads.transactions_table(spark, workdir).append(fx.transactions(spark))
    files = glob.glob(f"{workdir}/transactions/load_id=*/**/*.parquet", recursive=True)
    assert {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}
