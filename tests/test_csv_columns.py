"""CSV files with their own headers, and with mixed line ends. All rows are
made up for the tests."""

import datetime as dt

import pytest

from ledgerline.jobs import loads
from ledgerline.jobs.csv_columns import ColumnsDoNotFit, load_csv_into_columns
from ledgerline import schemas
from ledgerline.sources import landing

COLUMNS = ["transaction_dt", "operation_id", "currency_code", "amount", "account_number_from"]
TEXT = {"id": "string", "currency": "string", "sender": "string"}


def write(path, text):
    with open(path, "w", newline="") as f:
        f.write(text)


def test_fields_bind_by_position_with_guessed_and_given_types(spark, workdir):
    write(f"{workdir}/a.csv", "time,id,currency,amount,sender\n2026-02-01 10:00:00.000001,7,036,5,'007'\n2026-02-01 10:00:00,7,036,5,''\r\n")
    write(f"{workdir}/b.csv", "time,id,currency,amount,sender\n,'x\ny', 978,1.5,\n\n,'x\ny', 978,1.5,\n")
    table = loads.transactions_table(spark, f"{workdir}/staging")
    assert load_csv_into_columns(spark, workdir, table, COLUMNS, TEXT) == 4
    rows = [(r["transaction_dt"], r["operation_id"], r["currency_code"], r["amount"], r["account_number_from"], r["status"]) for r in table.read().collect()]
    noon = dt.datetime(2026, 2, 1, 10)
    assert sorted(rows, key=str) == sorted([
        (noon.replace(microsecond=1), "7", "036", 5.0, "007", None), (noon, "7", "036", 5.0, "", None),
        *2 * [(None, "x\ny", " 978", 1.5, None, None)]], key=str)


def test_carriage_returns_do_not_change_guessed_types(spark, workdir):
    write(f"{workdir}/a.csv", "id,currency,amount\r\na,036,5\r\nb,840,2\n")
    table = loads.transactions_table(spark, f"{workdir}/staging")
    assert load_csv_into_columns(spark, workdir, table, ["operation_id", "currency_code", "amount"], {"currency": "string"}) == 2
    assert sorted((r["currency_code"], r["amount"]) for r in table.read().collect()) == [("036", 5.0), ("840", 2.0)]


@pytest.mark.parametrize("columns, override", [
    (COLUMNS[:4], TEXT), (COLUMNS[:4] + ["amount"], TEXT), (COLUMNS[:4] + ["sender"], TEXT), (COLUMNS, {"code": "string"}),
    (["transaction_dt", "amount", "currency_code", "operation_id", "account_number_from"], TEXT)])
def test_nothing_is_loaded_where_columns_do_not_fit(spark, workdir, columns, override):
    write(f"{workdir}/a.csv", "time,id,currency,amount,sender\n2026-02-01 10:00:00,one,036,5,7\n")
    table = loads.transactions_table(spark, f"{workdir}/staging")
    with pytest.raises(Exception) as error:
        load_csv_into_columns(spark, workdir, table, columns, override)
    assert isinstance(error.value, ColumnsDoNotFit) or "doesn't fit its column" in str(error.value)
    assert table.read().count() == 0


def test_a_line_with_another_number_of_fields_stops_the_load(spark, workdir):
    write(f"{workdir}/a.csv", "time,id,currency,amount,sender\n2026-02-01 10:00:00,one,036,5,7\n2026-02-01 10:00:00,two\n")
    table = loads.transactions_table(spark, f"{workdir}/staging")
    with pytest.raises(Exception, match="doesn't have the header's fields"):
        load_csv_into_columns(spark, workdir, table, COLUMNS, TEXT)
    assert table.read().count() == 0


def test_mixed_line_ends_give_the_same_rows_at_every_split_size(spark, workdir):
    header = ",".join(schemas.TRANSACTION_COLUMNS)
    line = lambda op, end: f"{op},1,2,840,usa,done,transfer,1.5,2026-02-01 10:00:00{end}"
    lines = [line(f"op{i}", "\r\n" if i % 3 == 0 else "\n") for i in range(9)] + ["\r\n", " \n", line("'c\r\nd'", "\r\n"), "short,1\r\n", line("last", "")]
    write(f"{workdir}/transactions_batch_0.csv", header + "\r\n" + "".join(lines))
    write(f"{workdir}/transactions_batch_1.csv", header + "\n" + "".join(lines[:9]))
    found = []
    for splittable in (False, True):
        rows = landing.read_landing_csv(spark, workdir, schemas.TRANSACTIONS_SCHEMA, "*.csv", splittable=splittable).drop("file_modified")
        found.append(sorted(map(tuple, rows.collect()), key=str))
    assert found[0] == found[1] and len(found[0]) == 21
    assert sum(r[-1] for r in found[0]) == 1 and sum(r[8] is None for r in found[0]) == 1
    assert any(r[0] == "c\r\nd" for r in found[0])
