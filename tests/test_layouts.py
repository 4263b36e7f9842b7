"""Bucketed tables. All rows are made up for the test."""

import uuid

import pytest

from ledgerline.operators import quality
from ledgerline.sinks import layouts
from tests import fixtures as fx


@pytest.mark.parametrize("rows, buckets", [(0, 16), (64_000_000, 16), (64_000_001, 32), (10**12, 262_144)])
def test_buckets_follow_the_rows(rows, buckets):
    assert layouts.bucket_count(rows) == buckets


def test_a_bucketed_table_is_counted_without_a_shuffle(spark, workdir):
    rows = fx.transactions(spark)
    name, keys = f"clustered_{uuid.uuid4().hex[:8]}", ["transaction_dt", "operation_id"]
    layouts.write_bucketed(rows.union(rows.where("operation_id = 't03'")), name, f"{workdir}/table", None, keys, keys)
    found = quality.repeated_keys(spark.table(name))
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((r["operation_id"], r["rows"]) for r in found.collect()) == [("t03", 2), ("t03", 2)]
