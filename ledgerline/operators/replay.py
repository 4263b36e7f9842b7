"""Replay of the daily load cursor over arrival days, without a driver loop.

A daily load appends the rows of that day's files whose time is later than
the latest staged time. The cursor before day L is therefore the running
maximum of the per-day maxima of all earlier arrival days: appending the
largest row raises the cursor to it, and a day whose rows are all older
leaves it unchanged. That lets a whole history of runs be computed as one
aggregation to one row per arrival day, a running max over those few rows,
and a join back to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.joins import bounded_broadcast
from ledgerline.session import materialize

ARRIVAL = "arrival_date"


def cursor_per_arrival_day(rows: DataFrame, time_col: str, arrival_days: DataFrame | None = None) -> DataFrame:
    """(arrival_date, cursor_before): the staged maximum before each day's run.

    ``rows`` carries ``arrival_date``. ``arrival_days`` optionally lists
    further days (a run happens on every arrival day of any feed).
    """
    per_day = rows.groupBy(ARRIVAL).agg(F.max(time_col).alias("day_max"))
    if arrival_days is not None:
        per_day = arrival_days.select(ARRIVAL).distinct().join(per_day, ARRIVAL, "full")
    earlier = Window.orderBy(ARRIVAL).rowsBetween(Window.unboundedPreceding, -1)
    return per_day.select(ARRIVAL, F.max("day_max").over(earlier).alias("cursor_before"))


def replay_daily_loads(rows: DataFrame, time_col: str, arrival_col: str = "landed_at",
                       arrival_days: DataFrame | None = None) -> DataFrame:
    """Tag each row with its arrival day, the cursor of that day's run and
    ``skipped`` (time at or before the cursor).

    The per-day cursor table has one row per arrival day. It is computed
    first and broadcast after a check of its size, so the rows stay in place.
    """
    tagged = rows.withColumn(ARRIVAL, F.to_date(arrival_col))
    cursors = bounded_broadcast(materialize(cursor_per_arrival_day(tagged, time_col, arrival_days)))
    joined = tagged.join(cursors, ARRIVAL, "left")
    skipped = F.coalesce(F.col(time_col) <= F.col("cursor_before"), F.lit(False))
    return joined.withColumn("skipped", skipped)


def skipped_late_rows(replayed: DataFrame, time_col: str = "transaction_dt") -> DataFrame:
    """Skipped rows and operations per arrival day and event day."""
    return (
        replayed.where(F.col("skipped"))
        .groupBy(ARRIVAL, F.to_date(time_col).alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("rows_skipped"),
            F.count_distinct("operation_id").alias("operations_skipped"),
        )
    )


def run_report(replayed: DataFrame, time_col: str) -> DataFrame:
    """Per arrival day (one run each): the cursor the run started from, rows
    that landed, rows appended, rows skipped, and the cursor after the run."""
    return replayed.groupBy(ARRIVAL).agg(
        F.max("cursor_before").alias("cursor_before"),
        F.count(F.lit(1)).alias("rows_landed"),
        F.count_if(~F.col("skipped")).alias("rows_appended"),
        F.count_if(F.col("skipped")).alias("rows_skipped"),
        F.greatest(F.max("cursor_before"), F.max(time_col)).alias("cursor_after"),
    )
