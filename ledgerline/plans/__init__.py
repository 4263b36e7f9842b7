"""Report entry points: each takes (spark, tables_dir) and returns a lazy
DataFrame over the Parquet tables in ``tables_dir``."""
