"""The landing bucket: what is in it, what changed, and reading its files.

Object listings are plain DataFrames (a version history table, or a
``binaryFile`` listing of a folder), so "what is there at time T" and "what
arrived between T0 and T1" are windowed queries rather than driver loops over
paginated API calls.

Landing CSV files are read by Spark in place, one task per file split; no
file is downloaded to a single machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas
from ledgerline.functions import timestamp_ntz

# Landing file names: one glob to select files cheaply at listing time and
# one exact pattern on the last path segment.
TRANSACTION_FILE_GLOB = "transactions_batch_*.csv"
TRANSACTION_FILE_PATTERN = r"^transactions_batch_[0-9]+\.csv$"
RATES_FILE_NAME = "currencies_history.csv"

# A text field that is exactly this character reads as NULL. Spark maps an
# unquoted empty field to the null marker, and a quoted empty field ('')
# to empty text only when the marker is not the empty string.
_NULL_MARKER = "\u0000"

# Column the CSV parser fills with the raw line when a field cannot be parsed
# as its declared type or the line has the wrong number of fields; exposed as
# the boolean MALFORMED.
_CORRUPT = "_corrupt_record"
MALFORMED = "_malformed"

# CSV dialect of the landing files: header row, comma separated, text quoted
# with single quotes (doubled inside), NULL as an unquoted empty field, times
# with microseconds and no zone. Lines end in a line feed, with or without a
# carriage return before it.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": "'",
    "escape": "'",
    "multiLine": "true",
    "lineSep": "\n",
    "nullValue": _NULL_MARKER,
    "mode": "PERMISSIVE",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def last_segment(key: F.Column) -> F.Column:
    return F.regexp_extract(key, r"([^/]*)$", 1)


def object_kind(key: F.Column) -> F.Column:
    """'transactions', 'rates' or 'other' from the last segment of a key."""
    name = last_segment(key)
    return (
        F.when(name.rlike(TRANSACTION_FILE_PATTERN), F.lit("transactions"))
        .when(name == F.lit(RATES_FILE_NAME), F.lit("rates"))
        .otherwise(F.lit("other"))
    )


def list_source_files(objects: DataFrame, prefix: str = "landing/", as_of=None) -> DataFrame:
    """Current version of every object under ``prefix`` at time ``as_of``.

    ``objects`` is a version history (object_key, version_id, size_bytes,
    last_modified). One row per key with a version at or before ``as_of``:
    the latest such version, ties to the greater version_id. Folder markers,
    partial uploads and empty objects are listed like any other object.
    """
    o = objects.where(F.col("object_key").startswith(prefix))
    if as_of is not None:
        o = o.where(F.col("last_modified") <= timestamp_ntz(as_of))
    latest = F.max_by(
        F.struct("version_id", "size_bytes", "last_modified"),
        F.struct("last_modified", "version_id"),
    )
    return (
        o.groupBy("object_key")
        .agg(latest.alias("v"))
        .select("object_key", "v.version_id", "v.size_bytes", "v.last_modified")
    )


def changed_files_since(objects: DataFrame, since, until) -> DataFrame:
    """Object versions that arrived in (since, until], with their kind.

    ``versions_of_key`` counts the key's versions up to ``until``, so a run can
    tell a first delivery from a re-delivery of a reused file name.
    """
    upto = objects.where(F.col("last_modified") <= timestamp_ntz(until))
    # Versions per key by aggregation (combined map-side), not a window, so
    # a key with a long history never has to sit in one task.
    per_key = upto.groupBy("object_key").agg(F.count(F.lit(1)).alias("versions_of_key"))
    return (
        upto.where(F.col("last_modified") > timestamp_ntz(since))
        .join(per_key, "object_key")
        .select(
            "version_id",
            "object_key",
            "last_modified",
            "size_bytes",
            object_kind(F.col("object_key")).alias("kind"),
            "versions_of_key",
        )
    )


def list_folder(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Files under a folder (recursively) as (path, size_bytes, last_modified,
    modified, uri). ``modified`` is a point in time, ``last_modified`` the same
    in session time; ``uri`` is the path as rows of a scan name it.

    Uses the ``binaryFile`` source with the content column pruned, so only
    file metadata is listed.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root).select(
        F.col("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("last_modified"),
        F.col("modificationTime").alias("modified"),
        F.col("_metadata.file_path").alias("uri"),
    )


def object_key_of(path: F.Column, root: str, arrivals: bool) -> F.Column:
    """Key of a file relative to ``root``; under an arrival archive
    (``root/<arrival>/<key>``) the arrival folder is dropped as well."""
    tail = F.regexp_replace(path, r"^.*?" + root_pattern(root) + "/", "")
    if arrivals:
        tail = F.regexp_replace(tail, r"^[^/]+/", "")
    return tail


def root_pattern(root: str) -> str:
    """Regular expression matching ``root`` inside a file URI (scheme dropped)."""
    import re

    path = root.rstrip("/")
    path = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:", "", path)
    return re.escape(path)


def _bytes(text: str) -> int:
    """Spark size text ('128m', '134217728b', '1g') in bytes."""
    t = str(text).strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if t.endswith(suffix):
            return int(float(t[: -len(suffix)]) * units[suffix])
    return int(t)


def worth_splitting(spark: SparkSession, largest: int | None) -> bool:
    """Whether the largest of some files is more than one task reads at once."""
    return largest is not None and largest > _bytes(spark.conf.get("spark.sql.files.maxPartitionBytes", "128m"))


def _files_with_open_quotes(spark: SparkSession, root: str | list[str], glob: str, name_pattern: str | None) -> list[str]:
    """Paths of files in which some line ends inside a quoted field.

    In this dialect quotes come in pairs on a line (enclosing quotes and
    doubled inner quotes), so a line with an odd number of quote characters
    continues a field onto the next line. The check reads the files as
    plain text, which Spark splits freely; only file paths reach the driver.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
    lines = reader.text(root)
    if name_pattern:
        lines = lines.where(F.col("_metadata.file_name").rlike(name_pattern))
    quote = CSV_OPTIONS["quote"]
    quotes = F.length("value") - F.length(F.regexp_replace("value", quote, ""))
    flagged = lines.where(quotes % 2 == 1).select(F.col("_metadata.file_path").alias("p")).distinct()
    return [r[0] for r in flagged.collect()]


def read_landing_csv(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    glob: str,
    name_pattern: str | None = None,
    arrivals: bool = True,
    enforce_header: bool = False,
    splittable: bool | str = False,
    paths: list[str] | None = None,
    only: DataFrame | None = None,
) -> DataFrame:
    """Read every matching CSV file under ``root`` with a fixed schema.

    Columns bind by position, as a bulk loader binds them; with
    ``enforce_header=True`` Spark instead checks the header names against the
    schema and fails on a mismatch. Adds ``source_file`` (object key),
    ``file_modified`` and ``_malformed`` (a field did not parse as its type,
    or the line had the wrong number of fields; such fields read as NULL).
    The name pattern is applied to ``_metadata.file_name``.

    Quoted fields may hold line breaks, which needs whole-file parsing
    (one task per file). With ``splittable=True`` only the files that
    actually contain such a field are parsed whole; all other files are
    parsed line by line, so Spark splits a large file across many tasks.
    ``splittable="auto"`` does that only when some matching file is larger
    than ``spark.sql.files.maxPartitionBytes`` (a metadata-only listing
    decides), since smaller files gain nothing from splitting. Either way
    gives the same rows, whatever mix of line ends a file has; lines of white
    space only are none. ``paths`` names the files under ``root`` to read
    instead of all. ``only`` has the ``uri`` of files as ``list_folder`` gives
    it; rows of any other file, such as one that came after the listing, are
    left out inside the scan.
    """
    read = paths or root
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(_CORRUPT, T.StringType())])

    def reader(multi_line: bool):
        r = spark.read.schema(with_corrupt).options(**CSV_OPTIONS).option("multiLine", str(multi_line).lower())
        r = r.option("columnNameOfCorruptRecord", _CORRUPT)
        r = r.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
        if enforce_header:
            r = r.option("enforceSchema", "false")
        return r

    if splittable == "auto":
        largest = list_folder(spark, root, glob).agg(F.max("size_bytes")).first()[0]
        splittable = worth_splitting(spark, largest)
    if splittable:
        whole = _files_with_open_quotes(spark, read, glob, name_pattern)
        df = reader(False).csv(read)
        if whole:
            df = df.where(~F.col("_metadata.file_path").isin(whole))
    else:
        df = reader(True).csv(read)
    if name_pattern:
        df = df.where(F.col("_metadata.file_name").rlike(name_pattern))

    # Lines that end in a carriage return as well fail in their last field. The
    # parser reports them without it, so that they can be parsed once more.
    once_more = dict(CSV_OPTIONS, columnNameOfCorruptRecord=_CORRUPT)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in with_corrupt.fields)
    again = F.when(F.col(_CORRUPT).isNotNull(), F.from_csv(F.col(_CORRUPT), ddl, once_more))
    last = schema.fields[-1]

    def field(f: T.StructField) -> F.Column:
        own = F.regexp_replace(f.name, r"\r$", "") if f is last and isinstance(f.dataType, T.StringType) else F.col(f.name)
        return F.when(F.col("_again").isNotNull(), F.col("_again")[f.name]).otherwise(own).alias(f.name)

    # Line-by-line parsing skips lines of white space only; so does this. The
    # test on the first column keeps a data column in every plan.
    first = F.trim(F.coalesce(F.regexp_replace(F.col(schema.fieldNames()[0]).cast("string"), r"\r$", ""), F.lit("")))
    blank = F.coalesce(F.col(_CORRUPT), F.lit("x")).rlike(r"^\s*$") & (first == "")

    def tagged(frame: DataFrame) -> DataFrame:
        if only is not None:
            frame = frame.join(only.select("uri"), F.col("_metadata.file_path") == F.col("uri"), "left_semi")
        return frame.where(~blank).withColumn("_again", again).select(
            *(field(f) for f in schema.fields),
            object_key_of(F.col("_metadata.file_path"), root, arrivals).alias("source_file"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("file_modified"),
            F.coalesce(F.col("_again")[_CORRUPT], F.when(F.col("_again").isNull(), F.col(_CORRUPT))).isNotNull().alias(MALFORMED),
        )

    out = tagged(df)
    if splittable and whole:
        out = out.unionByName(tagged(reader(True).csv(whole)))
    return out


def scan_landing_files(spark: SparkSession, root: str, arrivals: bool = True) -> DataFrame:
    """All transaction files under ``root`` in one pass, tagged with their key.

    Only files named ``transactions_batch_<digits>.csv`` are read; the rates
    file, partial uploads, notes and folder markers are skipped by name.
    Codes keep leading zeros, empty text stays distinct from NULL and times
    keep microseconds because every column has a declared type.
    """
    df = read_landing_csv(
        spark,
        root,
        schemas.TRANSACTIONS_SCHEMA,
        TRANSACTION_FILE_GLOB,
        TRANSACTION_FILE_PATTERN,
        arrivals,
        splittable="auto",
    )
    return df.drop("file_modified", MALFORMED)


def _guessing_reader(spark: SparkSession, sample_ratio: float, glob: str, **options: str):
    opts = dict(CSV_OPTIONS, nullValue="", inferSchema="true", samplingRatio=str(sample_ratio), preferDate="false",
                timestampFormat="yyyy-MM-dd HH:mm:ss[.SSSSSS]", recursiveFileLookup="true", pathGlobFilter=glob)
    return spark.read.options(**(opts | options))


def scan_csv_inferred(spark: SparkSession, path: str, sample_ratio: float = 1.0, glob: str = "*") -> DataFrame:
    """Read CSV files with a header and column types guessed from the data.

    This is how a loader without a declared schema sees a file: codes such as
    '036' become the integer 36, and a column whose values all parse as
    numbers loses its text form. Kept for inspecting unknown files; the loads
    use the declared schemas instead. Inference costs an extra pass over the
    data (``sample_ratio`` bounds it).
    """
    schema = guess_csv_schema(spark, path, sample_ratio, glob)
    return _guessing_reader(spark, sample_ratio, glob, inferSchema="false").schema(schema).csv(path)


def guess_csv_schema(spark: SparkSession, path: str, sample_ratio: float = 1.0, glob: str = "*") -> T.StructType:
    """Headers of CSV files and the types that their values suggest. White
    space after a value, such as a carriage return, says nothing about it."""
    return _guessing_reader(spark, sample_ratio, glob, ignoreTrailingWhiteSpace="true").csv(path).schema
