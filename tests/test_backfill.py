"""Recovered rows and stored sender activity. All rows are made up for the
tests."""

import collections
import datetime as dt
import os
import random

from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.jobs.backfill import missing_rows
from tests.test_loads import write


def test_missing_rows_count_repeats(spark):
    landed = [("a", None)] * 2505 + [("b", 1.0)] * 2 + [(None, None)]
    staged = [("a", None)] * 3 + [("b", 1.0)] * 2 + [("c", 2.0)]
    found = missing_rows(spark.createDataFrame(landed, "k string, v double"), spark.createDataFrame(staged, "k string, v double"), ["k", "v"])
    assert collections.Counter(map(tuple, found.collect())) == {("a", None): 2502, (None, None): 1}
