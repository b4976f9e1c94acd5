"""Scalar and aggregate building blocks, each a native Column expression.

All of them stay inside whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000

# Leading or trailing Unicode white space (Java regex, Unicode classes on).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / _MICROS_PER_DAY).cast("int"))


def local_date(ts: Column | str, zone: str) -> Column:
    """Calendar date of an instant in ``zone``, whatever the session time zone.

    ``from_utc_timestamp`` shifts the instant so that its UTC wall clock reads the
    local wall clock; the UTC date of the shifted value is the local date.
    """
    return utc_date(F.from_utc_timestamp(col(ts), zone))


def strip(c: Column | str) -> Column:
    """Trim Unicode white space at both ends (Spark's ``trim`` only strips spaces)."""
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, NULL when nothing is left."""
    s = strip(c)
    return F.when(s != "", s)


def email_hash(c: Column | str) -> Column:
    """Lower-case hex SHA-256 of the trimmed, lower-cased address; NULL stays NULL."""
    return F.sha2(F.lower(strip(c)), 256)


def safe_div(num: Column | str, den: Column | str) -> Column:
    """Division that gives NULL instead of failing on a zero or NULL divisor."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def money(c: Column | str) -> Column:
    """Money as an exact decimal, so that sums do not depend on row order."""
    return col(c).cast("decimal(28,6)")


def money_sum(c: Column | str) -> Column:
    """Order-independent sum of a double money column (NULL over no rows)."""
    return F.sum(money(c)).cast("double")


def money_sum0(c: Column | str) -> Column:
    """As ``money_sum`` but 0 over no rows."""
    return F.coalesce(money_sum(c), F.lit(0.0))


def money_mean(c: Column | str) -> Column:
    """Order-independent mean of a double column (NULL over no non-NULL rows)."""
    return safe_div(F.sum(money(c)), F.count(col(c)))


def count_where(cond: Column) -> Column:
    return F.count_if(cond)


def pct_change(current: Column | str, prior: Column | str) -> Column:
    """100 x (current - prior) / prior; NULL when prior is NULL or 0."""
    return F.try_divide((col(current) - col(prior)) * 100.0, col(prior).cast("double"))


def share_pct(part: Column | str, total: Column | str) -> Column:
    """100 x part / total, or 0 unless the total is positive."""
    return F.when(col(total) > 0, col(part) * 100.0 / col(total)).otherwise(F.lit(0.0))


def paid() -> Column:
    """A paid ticket: not complimentary.  A NULL flag is neither paid nor comp."""
    return F.col("is_complimentary") == F.lit(False)


def comp() -> Column:
    return F.col("is_complimentary") == F.lit(True)


def redeemed() -> Column:
    return F.col("was_redeemed")
