"""Account numbers arrive as free text; the mart reads them as numbers.

An account counts as valid when, after trimming white space, it is 1 to 20
ASCII digits with a value above 0. Anything else (NULL, empty text, words,
digits with inner blanks, signs, 24-digit numbers) is rejected without an
error, so dirty text never aborts a refresh the way an implicit cast would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = r"^\s*([0-9]{1,20})\s*$"
_NEGATIVE = r"^\s*-([0-9]{1,20})\s*$"
_HAS_NONZERO = r"[1-9]"
# One pass: 1 to 20 digits between optional white space, not all zeros.
_VALID = r"^\s*(?=[0-9]{1,20}\s*$)0*[1-9][0-9]*\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_account(c) -> Column:
    """True when the text is a positive whole number of at most 20 digits."""
    return F.coalesce(_col(c).rlike(_VALID), F.lit(False))


def account_category(c) -> Column:
    """One of 'null', 'zero', 'negative', 'not_numeric' or 'valid'."""
    c = _col(c)
    digits = F.regexp_extract(c, _DIGITS, 1)
    negative = F.regexp_extract(c, _NEGATIVE, 1)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(c.rlike(_DIGITS) & ~digits.rlike(_HAS_NONZERO), F.lit("zero"))
        .when(c.rlike(_DIGITS), F.lit("valid"))
        .when(c.rlike(_NEGATIVE) & negative.rlike(_HAS_NONZERO), F.lit("negative"))
        .otherwise(F.lit("not_numeric"))
    )
