"""Column layouts and staging rules of the three managed tables.

The staging tables mirror the landing files column for column; the mart has
one row per transaction day and original currency.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a landing transaction file, in file order.
TRANSACTION_COLUMNS = [
    "operation_id",
    "account_number_from",
    "account_number_to",
    "currency_code",
    "country",
    "status",
    "transaction_type",
    "amount",
    "transaction_dt",
]

# Columns of the landing rates file, in file order.
CURRENCY_COLUMNS = ["currency_code", "currency_code_with", "date_update", "currency_code_div"]

# Columns of the mart, in table order.
MART_COLUMNS = [
    "date_update",
    "currency_from",
    "amount_total",
    "cnt_transactions",
    "avg_transactions_per_account",
    "cnt_accounts_make_transactions",
]
MART_KEYS = ["date_update", "currency_from"]
MART_MEASURES = [c for c in MART_COLUMNS if c not in MART_KEYS]

# Bookkeeping columns that travel with landed rows (file version and arrival).
LINEAGE_COLUMNS = ["src_file", "src_version", "landed_at"]

TRANSACTIONS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in TRANSACTION_COLUMNS[:7]]
    + [
        T.StructField("amount", T.DoubleType()),
        T.StructField("transaction_dt", T.TimestampNTZType()),
    ]
)

CURRENCIES_SCHEMA = T.StructType(
    [
        T.StructField("currency_code", T.StringType()),
        T.StructField("currency_code_with", T.StringType()),
        T.StructField("date_update", T.TimestampNTZType()),
        T.StructField("currency_code_div", T.DoubleType()),
    ]
)

MART_SCHEMA = T.StructType(
    [
        T.StructField("date_update", T.DateType()),
        T.StructField("currency_from", T.StringType()),
        T.StructField("amount_total", T.DoubleType()),
        T.StructField("cnt_transactions", T.LongType()),
        T.StructField("avg_transactions_per_account", T.DoubleType()),
        T.StructField("cnt_accounts_make_transactions", T.LongType()),
    ]
)

# Staging rules: declared maximum lengths (in characters) of the text columns,
# in the order they are checked, and the columns that must not be NULL.
TRANSACTION_MAX_LENGTHS = [
    ("operation_id", 100),
    ("account_number_from", 20),
    ("account_number_to", 20),
    ("currency_code", 3),
    ("country", 40),
    ("status", 12),
    ("transaction_type", 20),
]
TRANSACTION_REQUIRED = ["operation_id", "transaction_dt"]

CURRENCY_MAX_LENGTHS = [("currency_code", 3), ("currency_code_with", 3)]
CURRENCY_REQUIRED = ["date_update"]

# Load cursors: the time column whose staged maximum marks what is loaded.
TRANSACTION_CURSOR = "transaction_dt"
CURRENCY_CURSOR = "date_update"

# Values the mart query singles out: the completed status and the country
# whose currency is the conversion target.
COMPLETED_STATUS = "done"
BASE_COUNTRY = "usa"


def ddl(schema: T.StructType) -> str:
    """Spark DDL text of a schema, e.g. for JDBC ``createTableColumnTypes``."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
