"""Column expressions shared by the operators; all are JVM-side built-ins."""

from ledgerline.functions.accounts import account_category, is_valid_account
from ledgerline.functions.numbers import ratio_half_up
from ledgerline.functions.times import day_of, month_of, timestamp_ntz

__all__ = [
    "account_category",
    "is_valid_account",
    "ratio_half_up",
    "day_of",
    "month_of",
    "timestamp_ntz",
]
