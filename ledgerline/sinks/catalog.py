"""Catalog DDL for the managed tables and SQL views over their committed data.

``recreate_table`` drops and creates a typed, empty Parquet table with the
declared text lengths (Spark enforces ``VARCHAR(n)`` on insert). The views
expose what a SQL user queries: the staged rows of committed loads and the
current mart version, under stable names.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ledgerline import schemas

# Declared column types of the three tables, in table order.
TABLE_DDL = {
    "transactions": (
        "operation_id VARCHAR(100) NOT NULL, account_number_from VARCHAR(20), account_number_to VARCHAR(20), "
        "currency_code VARCHAR(3), country VARCHAR(40), status VARCHAR(12), transaction_type VARCHAR(20), "
        "amount DOUBLE, transaction_dt TIMESTAMP_NTZ"
    ),
    "currencies": (
        "currency_code VARCHAR(3), currency_code_with VARCHAR(3), date_update TIMESTAMP_NTZ NOT NULL, "
        "currency_code_div DOUBLE"
    ),
    "global_metrics": (
        "date_update DATE NOT NULL, currency_from VARCHAR(3), amount_total DOUBLE, cnt_transactions BIGINT, "
        "avg_transactions_per_account DOUBLE, cnt_accounts_make_transactions BIGINT"
    ),
}


def recreate_table(spark: SparkSession, name: str, kind: str, location: str,
                   partitioned_by: list[str] | None = None) -> None:
    """Create ``name`` empty with the DDL of ``kind`` ('transactions',
    'currencies' or 'global_metrics') as an external table at ``location``,
    replacing an existing external table of that name. Only catalog entries
    are dropped: data files are never deleted, so ``location`` should be a
    new folder."""
    from ledgerline.sinks.layouts import _drop_external

    _drop_external(spark, name)
    ddl = f"CREATE TABLE {name} ({TABLE_DDL[kind]}) USING parquet"
    if partitioned_by:
        ddl += f" PARTITIONED BY ({', '.join(partitioned_by)})"
    ddl += f" LOCATION '{location}'"
    spark.sql(ddl)


def register_views(spark: SparkSession, staging_root: str | None = None, mart_path: str | None = None,
                   prefix: str = "") -> list[str]:
    """Temp views ``<prefix>staging_transactions``, ``<prefix>staging_currencies``
    and ``<prefix>global_metrics`` over committed data; returns their names."""
    from ledgerline.jobs.loads import currencies_table, transactions_table
    from ledgerline.sinks.store import VersionedTable

    names = []
    if staging_root:
        for view, table in (("staging_transactions", transactions_table(spark, staging_root)),
                            ("staging_currencies", currencies_table(spark, staging_root))):
            table.read().createOrReplaceTempView(prefix + view)
            names.append(prefix + view)
    if mart_path:
        VersionedTable(spark, mart_path, schemas.MART_SCHEMA).read().createOrReplaceTempView(prefix + "global_metrics")
        names.append(prefix + "global_metrics")
    return names
