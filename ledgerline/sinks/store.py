"""Append-only staging tables and a versioned mart on plain Parquet folders.

Commit protocol. Every write goes to a folder of its own, named by a fresh,
time-ordered id, and counts only once a row naming it has been appended to
the table's manifest (``_commits``, a small Parquet folder). Readers and the
load cursor see committed writes only, so a job stopped part way, even after
writing some files, leaves nothing visible; rerunning it writes again under a
new id. This gives all-or-nothing loads and atomic mart publishing without a
table format such as Delta or Iceberg. One writer per table is assumed.

Staging layout::

    <table>/load_id=<id>/outcome=staged|rejected/event_date=<day>/part-*.parquet
    <table>/_commits/part-*.parquet   (load_id, rows, rejected, cursor_max, ...)
    <table>/_files/load_id=<id>/part-*.parquet   (landing files that the load read)

Staged and quarantined rows of one load are written by one job, so the
quarantine always matches the staged rows of the same committed load. The
``event_date`` partition lets a refresh that only needs some days prune
every other folder.

Mart layout::

    <mart>/version=<id>/part=<month>/part-*.parquet
    <mart>/_base_codes/version=<id>/part-*.parquet
    <mart>/_commits/part-*.parquet    (version, rows, loads seen, ...)
"""

from __future__ import annotations

import contextlib
import datetime as dt
import functools
import time
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

OUTCOME = "outcome"
EVENT_DATE = "event_date"
LOAD_ID = "load_id"
STAGED = "staged"
REJECTED = "rejected"


_EXCLUDED_RULES = "spark.sql.adaptive.optimizer.excludedRules"
_EMPTY_RULE = "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"


@contextlib.contextmanager
def counting(spark: SparkSession):
    """Keep the counting step of an Observation in plans that turn out to
    keep no row; adaptive execution would drop it with the rest of the plan."""
    before = spark.conf.get(_EXCLUDED_RULES, None)
    spark.conf.set(_EXCLUDED_RULES, f"{before},{_EMPTY_RULE}" if before else _EMPTY_RULE)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_EXCLUDED_RULES)
        else:
            spark.conf.set(_EXCLUDED_RULES, before)


def new_id() -> str:
    """Sortable unique id: UTC milliseconds, then random hex."""
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked of the Hadoop file system that serves it
    (local, HDFS, s3a, ...)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def part_files(spark: SparkSession, folder: str) -> frozenset[str]:
    """Names of the Parquet files right in a folder; none if it is missing."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return frozenset()
    names = (f.getPath().getName() for f in fs.listStatus(hpath))
    return frozenset(n for n in names if n.startswith("part-"))


def read_parquet_or_none(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """Parquet folder with a known schema, or None when it does not exist."""
    if not path_exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path)


#: What ``Manifest.rows`` has read: the files and their rows, by folder and columns.
_READ: dict[tuple, tuple[frozenset[str], list[Row]]] = {}


class Manifest:
    """Append-only list of committed writes of one table."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def read(self) -> DataFrame:
        df = read_parquet_or_none(self.spark, self.path, self.schema)
        return df if df is not None else self.spark.createDataFrame([], self.schema)

    def rows(self, columns: list[str]) -> list[Row]:
        """These columns of all committed writes. Files of a manifest never
        change, so a process reads each of them once."""
        key, names = (self.path, *columns), part_files(self.spark, self.path)
        read, rows = _READ.get(key, (frozenset(), []))
        if not read <= names:  # another table took the place of this one
            read, rows = frozenset(), []
        if names > read:
            files = [f"{self.path}/{n}" for n in sorted(names - read)]
            rows = rows + self.spark.read.schema(self.schema).parquet(*files).select(*columns).collect()
            _READ[key] = names, rows
        return rows

    def append(self, row: dict) -> None:
        # From an Arrow table no Python worker has to start for the one row.
        df = self.spark.createDataFrame(pa.Table.from_pylist([row], to_arrow_schema(self.schema)), self.schema)
        df.coalesce(1).write.mode("append").parquet(self.path)


# A loaded landing file: a new version under an old path differs in size or time.
FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_us", T.LongType()),
    ]
)

LOAD_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField(LOAD_ID, T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_rejected", T.LongType()),
        T.StructField("rows_not_newer", T.LongType()),
        T.StructField("rows_appended", T.LongType()),
        # Rejected rows that the load stored; unknown for some older loads.
        T.StructField("rows_quarantined", T.LongType()),
        T.StructField("cursor_before", T.TimestampNTZType()),
        T.StructField("cursor_max", T.TimestampNTZType()),
        T.StructField("files", T.ArrayType(FILE_SCHEMA)),
        T.StructField("arrival", T.StringType()),  # the arrival folder, if the load read one
        # The event days whose earlier loads this one replaces, if any.
        T.StructField("replaces_from", T.DateType()),
        T.StructField("replaces_to", T.DateType()),
        T.StructField("committed_at", T.TimestampNTZType()),
    ]
)


def _may_hold(load: Row, outcome: str, days: list | None) -> bool:
    """Whether a load can have stored rows of an outcome for some days. Its
    staged rows are later than the cursor it found, if it went by one, and not
    later than the cursor it left."""
    if load["rows_appended" if outcome == STAGED else "rows_quarantined"] == 0:
        return False
    if days is None or outcome != STAGED:
        return True
    before, last = load["cursor_before"], load["cursor_max"]
    return bool(days) and (before is None or before.date() <= max(days)) and (last is None or last.date() >= min(days))


class StagingTable:
    """An append-only staging table with a time column as its load cursor."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, cursor_col: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.cursor_col = cursor_col
        self.commits = Manifest(spark, f"{self.path}/_commits", LOAD_COMMIT_SCHEMA)

    # -- reading -----------------------------------------------------------
    def _loads(self) -> list[Row]:
        """Committed loads (one per run, so a short list)."""
        return self.commits.rows([LOAD_ID, "rows_appended", "rows_quarantined", "cursor_before", "cursor_max", "replaces_from", "replaces_to"])

    def committed_ids(self) -> list[str]:
        """Ids of committed loads."""
        return [r[LOAD_ID] for r in self._loads()]

    def _stored_schema(self) -> T.StructType:
        return T.StructType(
            list(self.schema.fields)
            + [
                T.StructField("reject_reason", T.StringType()),
                T.StructField(LOAD_ID, T.StringType()),
                T.StructField(OUTCOME, T.StringType()),
                T.StructField(EVENT_DATE, T.DateType()),
            ]
        )

    def _read_outcome(self, outcome: str, load_ids: list[str] | None, days=None) -> DataFrame:
        chosen = None if load_ids is None else set(load_ids)
        found = [r for r in self._loads() if chosen is None or r[LOAD_ID] in chosen]
        days = None if days is None else list(days)
        folders = [f"{self.path}/{LOAD_ID}={r[LOAD_ID]}" for r in found if _may_hold(r, outcome, days)]
        if not folders:
            return self.spark.createDataFrame([], self._stored_schema())
        df = self.spark.read.schema(self._stored_schema()).option("basePath", self.path).parquet(*folders).where(F.col(OUTCOME) == outcome)
        if outcome == STAGED:
            for r in found:
                if r["replaces_from"] is not None:
                    df = df.where((F.col(LOAD_ID) >= r[LOAD_ID]) | ~F.col(EVENT_DATE).between(F.lit(r["replaces_from"]), F.lit(r["replaces_to"])))
        if days is not None:
            df = df.where(F.col(EVENT_DATE).isin(days))
        return df

    def read(self, load_ids: list[str] | None = None, days=None) -> DataFrame:
        """Staged rows of committed loads (optionally some loads or days);
        partition filters prune folders before any file is opened."""
        return self._read_outcome(STAGED, load_ids, days).select(*self.schema.fieldNames())

    def on_replaced_days(self, load_ids: list[str], replacing: list[str]) -> DataFrame | None:
        """Staged rows of some loads on the event days whose earlier rows the
        ``replacing`` loads took the place of; None if those replace nothing."""
        chosen = set(replacing)
        spans = [F.col(EVENT_DATE).between(F.lit(r["replaces_from"]), F.lit(r["replaces_to"]))
                 for r in self._loads() if r[LOAD_ID] in chosen and r["replaces_from"] is not None]
        if not spans:
            return None
        return self._read_outcome(STAGED, load_ids).where(functools.reduce(Column.__or__, spans)).select(*self.schema.fieldNames())

    def quarantine(self, load_ids: list[str] | None = None) -> DataFrame:
        """Rejected rows of committed loads, with their reason."""
        return self._read_outcome(REJECTED, load_ids).drop(OUTCOME)

    def cursor(self):
        """Latest staged time over committed loads, or None when empty. The
        data is not read."""
        return max((r["cursor_max"] for r in self._loads() if r["cursor_max"] is not None), default=None)

    def loaded_files(self) -> DataFrame:
        """Landing files that committed loads have read."""
        commits = self.commits.read()
        named = commits.select(F.explode("files").alias("f")).select("f.*")
        folder = f"{self.path}/_files"
        if not path_exists(self.spark, folder):
            return named
        stored = self.spark.read.schema(T.StructType([*FILE_SCHEMA.fields, T.StructField(LOAD_ID, T.StringType())])).parquet(folder)
        return named.union(stored.join(commits.select(LOAD_ID), LOAD_ID, "left_semi").select(FILE_SCHEMA.fieldNames()))

    def write_files(self, files: DataFrame, load_id: str) -> None:
        """Note the landing files of a load; they count once it is committed."""
        files.select(FILE_SCHEMA.fieldNames()).write.parquet(f"{self.path}/_files/{LOAD_ID}={load_id}")

    # -- writing -----------------------------------------------------------
    def write_load(self, tagged: DataFrame, load_id: str) -> None:
        """Write rows tagged with ``outcome`` into the load's own folder."""
        cols = self.schema.fieldNames() + ["reject_reason", OUTCOME]
        out = tagged.select(*cols).withColumn(EVENT_DATE, F.to_date(F.col(self.cursor_col)))
        # Shuffle by the partition folders so each day is written by few
        # tasks (few, large files); adaptive execution splits a day that is
        # larger than the advisory partition size over several tasks.
        out = out.hint("rebalance", OUTCOME, EVENT_DATE)
        (
            out.write.mode("errorifexists")
            .option("compression", "zstd")
            .partitionBy(OUTCOME, EVENT_DATE)
            .parquet(f"{self.path}/{LOAD_ID}={load_id}")
        )

    def commit(self, load_id: str, **stats) -> None:
        row = {f.name: None for f in LOAD_COMMIT_SCHEMA.fields}
        row.update(stats)
        row[LOAD_ID] = load_id
        row["committed_at"] = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.commits.append(row)

    def append(self, rows: DataFrame) -> int:
        """Stage rows directly as one committed load (no validation, no
        cursor); used to seed a table. Returns rows written."""
        return self._stage(rows)

    def replace_days(self, rows: DataFrame, first: dt.date, last: dt.date) -> int:
        """Let ``rows`` take the place of all rows staged so far for the event
        days from ``first`` to ``last``. Rows of other days are left out, and
        what is stored for those days stays untouched. Readers see the old rows
        until the new ones are complete. Returns rows written."""
        day = F.to_date(F.col(self.cursor_col))
        return self._stage(rows.where(day.between(F.lit(first), F.lit(last))), replaces_from=first, replaces_to=last)

    def _stage(self, rows: DataFrame, **replaces: dt.date) -> int:
        from pyspark.sql import Observation

        load_id = new_id()
        obs = Observation("append")
        watched = rows.select(*self.schema.fieldNames()).observe(
            obs, F.count(F.lit(1)).alias("n"), F.max(self.cursor_col).alias("mx")
        )
        tagged = watched.withColumn("reject_reason", F.lit(None).cast("string"))
        with counting(self.spark):
            self.write_load(tagged.withColumn(OUTCOME, F.lit(STAGED)), load_id)
        stats = obs.get
        if stats["n"] or replaces:
            self.commit(load_id, rows_read=stats["n"], rows_appended=stats["n"], rows_rejected=0, rows_quarantined=0,
                        rows_not_newer=0, cursor_max=stats["mx"], **replaces)
        return stats["n"]


MART_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("rows_updated", T.LongType()),
        T.StructField("rows_inserted", T.LongType()),
        T.StructField("transaction_loads", T.ArrayType(T.StringType())),
        T.StructField("currency_loads", T.ArrayType(T.StringType())),
        T.StructField("through_batch", T.LongType()),
        T.StructField("base_country", T.StringType()),
        T.StructField("rate_match", T.StringType()),
        T.StructField("arrival", T.StringType()),
        # Where the rows are, if this version rewrote some parts only: the last
        # version written as a whole, and the versions of parts written since.
        T.StructField("whole_version", T.StringType()),
        T.StructField("newer_parts", T.MapType(T.StringType(), T.StringType())),
        T.StructField("published_at", T.TimestampNTZType()),
    ]
)


VERSION = "version"
PART = "part"


class VersionedTable:
    """A table replaced on every publish (the mart, projections).

    Each publish writes a new version folder and then appends one manifest row;
    readers pick the latest committed version, so they never see a half-written
    table. Old versions stay readable for audit. Rows can be stored by ``part``,
    a text made from their columns; a version may then rewrite some parts and
    keep the files of all others.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, part: Column | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.part = part
        self.commits = Manifest(spark, f"{self.path}/_commits", MART_COMMIT_SCHEMA)

    def current(self) -> Row | None:
        rows = self.commits.read().orderBy(F.col("version").desc()).limit(1).collect()
        return rows[0] if rows else None

    def read(self, version: str | None = None, parts: list[str] | None = None) -> DataFrame:
        """Rows of the current or an earlier version, optionally of some parts."""
        row = self.current() if version is None else self.commits.read().where(F.col("version") == version).first()
        return self.rows_of(row, parts)

    def rows_of(self, row: Row | None, parts: list[str] | None = None) -> DataFrame:
        """Rows of the version that a manifest row names; none without one."""
        if row is None:
            return self.spark.createDataFrame([], self.schema)
        whole, newer = row["whole_version"] or row["version"], row["newer_parts"] or {}
        held = (F.col(VERSION) == whole) & (F.col(PART).isNull() | ~F.col(PART).isin(list(newer)))
        for v in set(newer.values()):
            held = held | (F.col(VERSION) == v) & F.col(PART).isin([p for p in newer if newer[p] == v])
        if parts is not None:
            held = held & F.col(PART).isin(parts)
        stored = T.StructType([*self.schema.fields, T.StructField(VERSION, T.StringType()), T.StructField(PART, T.StringType())])
        folders = [f"{self.path}/{VERSION}={v}" for v in sorted({whole, *newer.values()})]
        rows = self.spark.read.schema(stored).option("basePath", self.path).parquet(*folders)
        return rows.where(held).select(*self.schema.fieldNames())

    def base_codes(self, version: str | None = None) -> DataFrame | None:
        if version is None:
            cur = self.current()
            if cur is None:
                return None
            version = cur["version"]
        path = f"{self.path}/_base_codes/version={version}"
        return read_parquet_or_none(self.spark, path, "currency_code string")

    def write_version(self, df: DataFrame, base_codes: DataFrame | None = None) -> tuple[str, int]:
        """Write the rows of a new version (not yet visible)."""
        from pyspark.sql import Observation

        version = new_id()
        obs = Observation(f"publish_{version.replace('-', '_')}")
        watched = df.select(*self.schema.fieldNames()).observe(obs, F.count(F.lit(1)).alias("n"))
        with counting(self.spark):
            folder = f"{self.path}/{VERSION}={version}"
            if self.part is None:
                watched.write.mode("errorifexists").parquet(folder)
            else:
                by_part = watched.withColumn(PART, self.part).hint("rebalance", PART)
                by_part.write.mode("errorifexists").partitionBy(PART).parquet(folder)
        if base_codes is not None:
            base_codes.select("currency_code").coalesce(1).write.mode("errorifexists").parquet(
                f"{self.path}/_base_codes/version={version}"
            )
        return version, obs.get["n"]

    def commit_version(self, version: str, rows: int, replaced: tuple[Row, list[str]] | None = None, **stats) -> None:
        """Make a written version current: one manifest row. ``replaced`` names
        the version before it and the parts rewritten, if it keeps the others."""
        row = {f.name: None for f in MART_COMMIT_SCHEMA.fields}
        row.update(stats)
        if replaced:
            before, parts = replaced
            row["whole_version"] = before["whole_version"] or before["version"]
            row["newer_parts"] = (before["newer_parts"] or {}) | {p: version for p in parts}
        row["version"] = version
        row["rows"] = rows
        row["published_at"] = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.commits.append(row)

    def publish(self, df: DataFrame, base_codes: DataFrame | None = None, **stats) -> str:
        """Write ``df`` as a new version and make it current."""
        version, rows = self.write_version(df, base_codes)
        self.commit_version(version, rows, **stats)
        return version
