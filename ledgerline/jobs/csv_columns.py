"""Load CSV files of any layout into chosen columns of a staging table.

The files' fields take the types that their values suggest, except where the
caller sets them, and bind to table columns by position. This suits files from
outside, whose headers and column order are their own; the daily loads use
their declared schemas instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sinks.store import StagingTable
from ledgerline.sources import landing


class ColumnsDoNotFit(ValueError):
    """The column list fits neither the files' fields nor the table's columns."""


def guessed_schema(spark: SparkSession, path: str, type_override: dict[str, str] | None = None, glob: str = "*.csv") -> T.StructType:
    """Types that the values of all files suggest, by header, with the types in
    ``type_override`` instead where it has any. Times are without a zone."""
    override = dict(type_override or {})
    found = landing.guess_csv_schema(spark, path, glob=glob)
    unknown = set(override) - set(found.fieldNames())
    if unknown:
        raise ColumnsDoNotFit(f"no such fields in the files: {sorted(unknown)}")

    def kind(f: T.StructField) -> T.DataType:
        if f.name in override:
            return T.DataType.fromDDL(override[f.name])
        return T.TimestampNTZType() if isinstance(f.dataType, T.TimestampType) else f.dataType

    return T.StructType([T.StructField(f.name, kind(f)) for f in found.fields])


def _fitting(field: Column, name: str, kind: T.DataType) -> Column:
    """The field as the table's type; a value that has none stops the load."""
    cast = field.try_cast(kind)
    message = F.concat(F.lit(f"field {name} doesn't fit its column: "), field.cast("string"))
    return F.when(field.isNotNull() & cast.isNull(), F.raise_error(message)).otherwise(cast)


def load_csv_into_columns(spark: SparkSession, path: str, table: StagingTable, columns: list[str],
                          type_override: dict[str, str] | None = None, glob: str = "*.csv") -> int:
    """Append every line of the files under ``path`` to ``table``; returns rows.

    ``columns`` names the table column of each field, in the files' order,
    whatever the headers say; other table columns stay NULL. ``type_override``
    sets the types of single fields by header, for example ``string`` for codes
    with leading zeros. No staging rules and no cursor apply. Nothing is loaded
    if the list has another length than the header, repeats a column or names
    one that the table lacks, if a line has another number of fields, or if a
    value doesn't fit its column.
    """
    schema = guessed_schema(spark, path, type_override, glob)
    names = table.schema.fieldNames()
    if len(columns) != len(schema) or len(set(columns)) < len(columns) or set(columns) - set(names):
        raise ColumnsDoNotFit(f"{columns} for fields {schema.fieldNames()} and columns {names}")
    # Fields go by position from here on: headers may repeat table columns.
    fields = T.StructType([T.StructField(f"_field{i}", f.dataType) for i, f in enumerate(schema.fields)])
    lines = landing.read_landing_csv(spark, path, fields, glob, splittable="auto")
    whole = F.when(F.col(landing.MALFORMED), F.raise_error(F.lit("a line doesn't have the header's fields"))).otherwise(F.lit(True))
    bound = {c: _fitting(F.col(f.name), h.name, table.schema[c].dataType) for c, f, h in zip(columns, fields.fields, schema.fields)}
    rows: DataFrame = lines.where(whole).select(*(bound.get(c, F.lit(None).cast(table.schema[c].dataType)).alias(c) for c in names))
    return table.append(rows)
