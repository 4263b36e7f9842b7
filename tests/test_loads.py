"""Loads, exports and refreshes on small landing files written by the tests.

Every record here is made up for the test.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.jobs import loads
from ledgerline.operators import validation
from ledgerline.sinks import csv_export
from ledgerline.sinks.store import OUTCOME, STAGED
from ledgerline.sources import landing
from tests import fixtures as fx

HEADER = ",".join(schemas.TRANSACTION_COLUMNS)


def write(path, lines, header=HEADER):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("\n".join(([header] if header else []) + lines) + "\n")


def tx_line(op, ts, amount="1.0", frm="1", to="2", code="840", country="usa", status="done"):
    return f"{op},{frm},{to},{code},{country},{status},transfer,{amount},{ts}"


def test_scan_keeps_text_exactly_and_skips_non_data(spark, workdir):
    root = os.path.join(workdir, "landing")
    write(f"{root}/2026-02-02/landing/shard=000/transactions_batch_0.csv", [
        "'a,1', 007 ,2,036,'o''hara',done,transfer,12.5,2026-02-01 10:00:00.000001",
        "b2,'',,036,usa,done,transfer,,2026-02-01 23:59:59.999999",
        "'c\nd',1,2,840,usa,done,transfer,-1e+16,2026-02-01 00:00:00",
    ])
    write(f"{root}/2026-02-02/landing/shard=000/transactions_batch_1.csv", [])  # header only
    write(f"{root}/2026-02-02/landing/shard=000/transactions_batch_1.csv.part", ["x,y"])
    write(f"{root}/2026-02-02/landing/shard=000/notes.txt", ["not data"], header=None)
    write(f"{root}/2026-02-02/landing/currencies_history.csv", ["840,978,2026-02-01 00:00:00,0.9"],
          header="currency_code,currency_code_with,date_update,currency_code_div")
    rows = {r["operation_id"]: r for r in landing.scan_landing_files(spark, root).collect()}
    assert set(rows) == {"a,1", "b2", "c\nd"}
    a, b = rows["a,1"], rows["b2"]
    assert a["account_number_from"] == " 007 " and a["currency_code"] == "036" and a["country"] == "o'hara"
    assert a["transaction_dt"] == dt.datetime(2026, 2, 1, 10, 0, 0, 1)
    assert b["account_number_from"] == "" and b["account_number_to"] is None and b["amount"] is None
    assert rows["c\nd"]["amount"] == -1e16
    assert a["source_file"] == "landing/shard=000/transactions_batch_0.csv"


def test_cursor_compares_microseconds(spark, workdir):
    root, staging = os.path.join(workdir, "landing"), os.path.join(workdir, "staging")
    table = loads.transactions_table(spark, staging)
    seed = fx.transactions(spark, [("s", "1", "2", "840", "usa", "done", "t", 1.0, fx.ts("2026-02-01 10:00:00.5"))])
    table.append(seed)
    write(f"{root}/d1/landing/transactions_batch_0.csv", [
        tx_line("p2", "2026-02-01 10:00:00.2"), tx_line("p5", "2026-02-01 10:00:00.5"),
        tx_line("p7", "2026-02-01 10:00:00.7"),
    ])
    report = loads.load_transactions(spark, root, staging)
    assert (report["rows_read"], report["rows_not_newer"], report["rows_appended"]) == (3, 2, 1)
    assert sorted(r[0] for r in table.read().select("operation_id").collect()) == ["p7", "s"]
    assert report["cursor_after"] == dt.datetime(2026, 2, 1, 10, 0, 0, 700000)


def test_empty_or_header_only_input_commits_nothing(spark, workdir):
    root, staging = os.path.join(workdir, "landing"), os.path.join(workdir, "staging")
    os.makedirs(root)
    assert loads.load_transactions(spark, root, staging)["wrote"] is False
    write(f"{root}/d1/landing/transactions_batch_3.csv", [])
    report = loads.load_transactions(spark, root, staging)
    assert report["wrote"] is False and report["rows_read"] == 0
    assert loads.transactions_table(spark, staging).committed_ids() == []


def test_rejects_go_to_quarantine_and_reruns_append_nothing(spark, workdir):
    root, staging = os.path.join(workdir, "landing"), os.path.join(workdir, "staging")
    write(f"{root}/d1/landing/transactions_batch_0.csv", [
        tx_line("ok1", "2026-02-01 10:00:00"), tx_line("ok2", "2026-02-01 11:00:00", code="36"),
        tx_line("", "2026-02-01 12:00:00").replace(",", ",", 1), tx_line("bad", "2026-02-01 12:00:00", code="USDX"),
        tx_line("late", ""),
    ])
    first = loads.load_transactions(spark, root, staging)
    assert (first["rows_appended"], first["rows_rejected"]) == (2, 3)
    table = loads.transactions_table(spark, staging)
    reasons = sorted(r[0] for r in table.quarantine().select("reject_reason").collect())
    assert reasons == ["null_operation_id", "null_transaction_dt", "too_long:currency_code"]
    again = loads.load_transactions(spark, root, staging, only_new_files=False)
    assert again["rows_appended"] == 0 and table.read().count() == 2


def test_unfinished_load_is_ignored_and_rerun_converges(spark, workdir):
    root, staging = os.path.join(workdir, "landing"), os.path.join(workdir, "staging")
    write(f"{root}/d1/landing/transactions_batch_0.csv",
          [tx_line(f"op{i}", f"2026-02-01 10:00:{i:02d}") for i in range(30)] + [tx_line("op0", "2026-02-01 10:00:00")])
    table = loads.transactions_table(spark, staging)
    # A stopped run: half of the rows written under its id, never committed.
    partial = landing.scan_landing_files(spark, root).drop("source_file").limit(15)
    table.write_load(partial.withColumn("reject_reason", F.lit(None).cast("string"))
                     .withColumn(OUTCOME, F.lit(STAGED)), "0000000000000-stopped")
    assert table.cursor() is None and table.read().count() == 0
    loads.load_transactions(spark, root, staging)
    assert table.read().count() == 31


def test_csv_export_round_trip(spark, workdir):
    rows = [
        ("a,b", "it's", " 7 ", "036", "", None, "line\nbreak", 0.1, fx.ts("2026-02-01 23:59:59.999999")),
        ("x", None, "", "840", "usa", "done", "t", None, None),
        ("x", None, "", "840", "usa", "done", "t", None, None),
    ]
    df = spark.createDataFrame(rows, schemas.TRANSACTIONS_SCHEMA)
    path = os.path.join(workdir, "export")
    csv_export.export_csv(df, path, order_by=["transaction_dt", "operation_id"])
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert "'a,b','it''s', 7 ,036,''," in text and "2026-02-01 23:59:59.999999" in text
    back = csv_export.read_export(spark, path, schemas.TRANSACTIONS_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_bucketed_layout_is_recorded_in_catalog(spark, workdir):
    from ledgerline.sinks import layouts

    df = fx.transactions(spark)
    layouts.write_bucketed(df, "t_bucketed_test", os.path.join(workdir, "b"), 4,
                           ["transaction_dt", "operation_id"], ["transaction_dt", "operation_id"])
    info = {r[0].strip(): (r[1] or "").strip() for r in spark.sql("DESCRIBE TABLE EXTENDED t_bucketed_test").collect()}
    assert info["Num Buckets"] == "4"
    assert info["Bucket Columns"] == "[`transaction_dt`, `operation_id`]"
    assert info["Sort Columns"] == "[`transaction_dt`, `operation_id`]"
    assert spark.table("t_bucketed_test").count() == df.count()
    # Writing again re-points the table at a new folder; the old one stays.
    first = spark.table("t_bucketed_test").inputFiles()[0]
    layouts.write_bucketed(df, "t_bucketed_test", os.path.join(workdir, "b"), 4,
                           ["transaction_dt", "operation_id"], ["transaction_dt", "operation_id"])
    assert os.path.exists(first.replace("file:", "")) and spark.table("t_bucketed_test").count() == df.count()


def test_sorted_copy_is_sorted_within_files_and_replaced_whole(spark, workdir):
    from ledgerline.sinks import layouts
    from ledgerline.sinks.store import VersionedTable

    df = fx.transactions(spark)
    target = VersionedTable(spark, os.path.join(workdir, "copy"), df.select("operation_id", "transaction_dt").schema)
    v1 = layouts.rebuild_sorted_copy(df, target, ["operation_id", "transaction_dt"], ["transaction_dt"], partitions=3)
    v2 = layouts.rebuild_sorted_copy(df, target, ["operation_id", "transaction_dt"], ["transaction_dt"], partitions=3)
    assert v1 != v2 and target.current()["version"] == v2
    files = target.read().select(F.input_file_name().alias("f"), "transaction_dt").collect()
    by_file = {}
    for f, t in files:
        by_file.setdefault(f, []).append(t)
    assert all(ts == sorted(ts) for ts in by_file.values())
    assert target.read().count() == df.count()


def test_inferred_scan_loses_leading_zeros(spark, workdir):
    path = os.path.join(workdir, "rates.csv")
    write(path, ["036,840,2026-02-01 00:00:00,0.66"], header="currency_code,currency_code_with,date_update,currency_code_div")
    df = landing.scan_csv_inferred(spark, path)
    assert dict(df.dtypes)["currency_code"] == "int"
    assert df.first()["currency_code"] == 36


def test_each_bucket_file_holds_one_bucket(spark, workdir):
    from ledgerline.sinks import layouts

    df = spark.range(2000).select((F.col("id") % 97).alias("k"), F.col("id"))
    path = layouts.write_bucketed(df, "t_bucket_files", os.path.join(workdir, "b3"), 4, ["k"], ["k"],
                                  files_per_bucket=3)
    names = [f for f in os.listdir(path) if f.endswith(".parquet")]
    # file names end in _<bucket id>.c000...; one bucket per writing task
    buckets = {}
    for n in names:
        task = n.split("-")[1]
        buckets.setdefault(task, set()).add(n.split("_")[-1].split(".")[0])
    assert all(len(b) == 1 for b in buckets.values())
    assert spark.table("t_bucket_files").count() == 2000


def test_header_check_rejects_reordered_columns(spark, workdir):
    import pytest as _pytest

    path = os.path.join(workdir, "h", "landing", "transactions_batch_0.csv")
    reordered = ",".join(["account_number_from", "operation_id"] + schemas.TRANSACTION_COLUMNS[2:])
    write(path, [tx_line("a", "2026-02-01 10:00:00")], header=reordered)
    root = os.path.join(workdir, "h")
    # By position (the default), the first column is read as operation_id.
    positional = landing.read_landing_csv(spark, root, schemas.TRANSACTIONS_SCHEMA, landing.TRANSACTION_FILE_GLOB,
                                          arrivals=False)
    assert positional.first()["operation_id"] == "a"
    checked = landing.read_landing_csv(spark, root, schemas.TRANSACTIONS_SCHEMA, landing.TRANSACTION_FILE_GLOB,
                                       arrivals=False, enforce_header=True)
    with _pytest.raises(Exception):
        checked.collect()


def test_loading_in_increasing_time_batches_equals_one_load(spark, workdir):
    lines = [tx_line(f"op{i:02d}", f"2026-02-0{1 + i // 10} {i % 10:02d}:00:00.{i:06d}") for i in range(30)]
    lines.append(lines[5])  # a repeated record travels in the same file
    one_root, batch_root = os.path.join(workdir, "one"), os.path.join(workdir, "batches")
    write(f"{one_root}/d1/landing/transactions_batch_0.csv", lines)
    for k in range(3):
        write(f"{batch_root}/d{k}/landing/transactions_batch_0.csv",
              [ln for ln in lines if ln.split(",")[-1].startswith(f"2026-02-0{k + 1}")])
    one, batched = os.path.join(workdir, "s_one"), os.path.join(workdir, "s_batched")
    loads.load_transactions(spark, one_root, one)
    for k in range(3):
        loads.load_transactions(spark, f"{batch_root}/d{k}", batched, arrivals=False)
    def rows(staging):
        return sorted(map(tuple, loads.transactions_table(spark, staging).read().collect()), key=str)

    assert rows(one) == rows(batched) and len(rows(one)) == 31


def test_large_files_split_and_keep_multiline_records(spark, workdir):
    root = os.path.join(workdir, "big")
    plain = [tx_line(f"p{i:04d}", "2026-02-01 10:00:00") for i in range(400)]
    write(f"{root}/d1/landing/transactions_batch_0.csv", plain)
    write(f"{root}/d1/landing/transactions_batch_1.csv", ["'x\ny',1,2,840,usa,done,t,1.0,2026-02-01 10:00:00"] + plain[:3])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        df = landing.scan_landing_files(spark, root)
        rows = df.collect()
        parts = df.rdd.getNumPartitions()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 404 and parts > 2
    assert sum(1 for r in rows if r["operation_id"] == "x\ny") == 1


def test_recreated_table_enforces_declared_lengths(spark, workdir):
    from ledgerline.sinks import catalog

    catalog.recreate_table(spark, "t_staging_tx", "transactions", location=os.path.join(workdir, "t"))
    catalog.recreate_table(spark, "t_staging_tx", "transactions", location=os.path.join(workdir, "t2"))
    fx.transactions(spark).limit(3).write.insertInto("t_staging_tx")
    assert spark.table("t_staging_tx").count() == 3
    too_long = fx.transactions(spark, [("x", "1", "2", "8400", "usa", "done", "t", 1.0, fx.ts("2026-02-01 00:00:00"))])
    with __import__("pytest").raises(Exception):
        too_long.write.insertInto("t_staging_tx")


def test_unparsable_fields_are_quarantined_not_staged_as_null(spark, workdir):
    root, staging = os.path.join(workdir, "landing"), os.path.join(workdir, "staging")
    write(f"{root}/d1/landing/transactions_batch_0.csv", [
        tx_line("ok", "2026-02-01 10:00:00"),
        tx_line("nan", "2026-02-01 10:00:00", amount="12,5"),   # one field too many: the time shifts
        tx_line("txt", "2026-02-01 10:00:00", amount="abc"),    # not a number
        tx_line("empty", "2026-02-01 10:00:00", amount=""),     # NULL amount: accepted
    ])
    report = loads.load_transactions(spark, root, staging)
    table = loads.transactions_table(spark, staging)
    assert sorted(r[0] for r in table.read().select("operation_id").collect()) == ["empty", "ok"]
    # Rules keep their order: the shifted time fails first, as a NULL time.
    assert sorted((r[0], r[1]) for r in table.quarantine().select("operation_id", "reject_reason").collect()) == [
        ("nan", "null_transaction_dt"), ("txt", "malformed_row")]
    assert report["rows_rejected"] == 2


def test_new_files_count_whatever_their_time_and_the_session_zone(spark, workdir):
    root, staging = os.path.join(workdir, "landing"), os.path.join(workdir, "staging")
    write(f"{root}/d1/landing/transactions_batch_0.csv", [tx_line("a", "2026-02-01 10:00:00")])
    assert loads.load_transactions(spark, root, staging)["rows_appended"] == 1
    copied = f"{root}/d1/landing/transactions_batch_1.csv"
    write(copied, [tx_line("b", "2026-02-02 10:00:00")])
    hour_ago = os.stat(copied).st_mtime - 3600
    os.utime(copied, (hour_ago, hour_ago))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        report = loads.load_transactions(spark, root, staging)
        assert (report["rows_read"], report["rows_appended"]) == (1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert loads.load_transactions(spark, root, staging)["rows_read"] == 0


def test_late_rows_are_counted_when_none_is_kept(spark, workdir):
    root, staging = os.path.join(workdir, "landing"), os.path.join(workdir, "staging")
    loads.transactions_table(spark, staging).append(
        fx.transactions(spark, [("s", "1", "2", "840", "usa", "done", "t", 1.0, fx.ts("2026-02-05 10:00:00"))]))
    write(f"{root}/d1/landing/transactions_batch_0.csv", [tx_line(f"l{i}", "2026-02-01 10:00:00") for i in range(5)])
    report = loads.load_transactions(spark, root, staging)
    assert (report["rows_read"], report["rows_not_newer"], report["rows_appended"]) == (5, 5, 0)


def test_csv_rows_do_not_depend_on_the_split_size(spark, workdir):
    root = os.path.join(workdir, "landing")
    write(f"{root}/d1/landing/transactions_batch_0.csv", [tx_line("a", "2026-02-01 10:00:00"), "   ", "", tx_line("b", "2026-02-01 10:00:00")])
    write(f"{root}/d1/landing/transactions_batch_1.csv", ["'x\n \ny',1,2,840,usa,done,t,1.0,2026-02-01 10:00:00", "  "])
    found = []
    for size in ("16", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            rows = landing.scan_landing_files(spark, root)
            found.append((sorted(r["operation_id"] for r in rows.collect()), rows.count()))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found == [(["a", "b", "x\n \ny"], 3)] * 2


def test_many_new_files_are_chosen_inside_the_scan(spark, workdir, monkeypatch):
    monkeypatch.setattr(loads, "MAX_NAMED_FILES", 1)
    root, staging = os.path.join(workdir, "landing é 1"), os.path.join(workdir, "staging")
    for i in range(3):
        write(f"{root}/d 1/landing/transactions_batch_{i}.csv", [tx_line(f"op{i}", f"2026-02-01 10:00:0{i}")])
    table = loads.transactions_table(spark, staging)
    assert loads.load_transactions(spark, root, staging)["rows_appended"] == 3
    assert table.commits.read().select("files").first()[0] is None and table.loaded_files().count() == 3
    assert loads.load_transactions(spark, root, staging)["rows_read"] == 0
    for i in range(3, 6):
        write(f"{root}/d 2/landing/transactions_batch_{i}.csv", [tx_line(f"op{i}", f"2026-02-01 10:00:0{i}")])
    assert loads.load_transactions(spark, root, staging)["rows_read"] == 3
    assert table.read().count() == 6 and table.loaded_files().count() == 6


def test_scan_leaves_out_files_that_came_after_the_listing(spark, workdir):
    write(f"{workdir}/a/transactions_batch_0.csv", [tx_line("old", "2026-02-01 10:00:00")])
    listed = landing.list_folder(spark, workdir).select("uri").collect()
    write(f"{workdir}/a/transactions_batch_1.csv", [tx_line("new", "2026-02-01 10:00:00")])
    rows = landing.read_landing_csv(spark, workdir, schemas.TRANSACTIONS_SCHEMA, "*.csv", only=spark.createDataFrame(listed, "uri string"))
    assert [r["operation_id"] for r in rows.collect()] == ["old"]


def test_days_are_read_from_the_loads_that_can_hold_them(spark, workdir):
    # Rows are made up for the test.
    staging = os.path.join(workdir, "staging")
    table = loads.transactions_table(spark, staging)
    for day in (1, 3, 5):
        rows = fx.transactions(spark, [(f"op{day}", "1", "2", "840", "usa", "done", "t", 1.0, fx.ts(f"2026-02-0{day} 10:00:00"))])
        loads.load_rows(rows, table, validation.validate_transactions, "staging.transactions")
        assert table.cursor() == fx.ts(f"2026-02-0{day} 10:00:00")
    for day in (1, 3, 5):
        read = loads.transactions_table(spark, staging).read(days=[dt.date(2026, 2, day)])
        assert [r["operation_id"] for r in read.collect()] == [f"op{day}"]
        assert len({f.split("load_id=")[1].split("/")[0] for f in read.inputFiles()}) <= 2
    assert table.read(days=[dt.date(2026, 2, 9)]).count() == 0 and table.read().count() == 3
    assert table.quarantine().inputFiles() == []
