"""Numeric and text expressions with the semantics the jobs need.

Spark's defaults differ from the conventions used by the research jobs in a
few places, so those rules live here once:

* ``x / 0`` is +/-Infinity by the sign of ``x`` and ``0 / 0`` is NULL
  (ANSI Spark raises, non-ANSI Spark returns NULL).
* NaN is turned into NULL at every input, because ``NaN > 3`` is true in Spark.
* Rounding to ``d`` places is half-to-even on the exact binary value, like
  Python's ``round``; ``round``/``bround`` work on the decimal string instead.
* Text is stripped of any Unicode white space, not only of ASCII spaces.
"""

from __future__ import annotations

import calendar
import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPS = 1e-9

_POS_INF = float("inf")
_NEG_INF = float("-inf")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fdiv(x: str | Column, y: str | Column) -> Column:
    """Divide with x/0 = +/-Infinity by the sign of x and 0/0 = NULL."""
    x, y = col(x).cast("double"), col(y).cast("double")
    return (
        F.when(x.isNull() | y.isNull(), F.lit(None).cast("double"))
        .when(y != 0, x / y)
        .when(x > 0, F.lit(_POS_INF))
        .when(x < 0, F.lit(_NEG_INF))
        .otherwise(F.lit(None).cast("double"))
    )


def sql_fdiv(x: str, y: str) -> str:
    """SQL text of ``fdiv`` for two SQL expressions."""
    return (f"(CASE WHEN ({x}) IS NULL OR ({y}) IS NULL THEN CAST(NULL AS DOUBLE) "
            f"WHEN ({y}) <> 0 THEN CAST({x} AS DOUBLE) / ({y}) "
            f"WHEN ({x}) > 0 THEN CAST('Infinity' AS DOUBLE) "
            f"WHEN ({x}) < 0 THEN CAST('-Infinity' AS DOUBLE) END)")


def nan_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c.cast("double"))


def sql_is_finite(c: str) -> str:
    """SQL text: a non-null value that is neither NaN nor +/-Infinity."""
    v = f"CAST({c} AS DOUBLE)"
    return f"({v} IS NOT NULL AND NOT isnan({v}) AND abs({v}) <> CAST('Infinity' AS DOUBLE))"


def sql_round_half_even(c: str, places: int) -> str:
    """SQL text of ``round_half_even``."""
    pattern = "0" if places == 0 else "0." + "0" * places
    v = f"CAST({c} AS DOUBLE)"
    return (f"(CASE WHEN {sql_is_finite(c)} THEN CAST(format_number({v}, '{pattern}') AS DOUBLE) "
            f"ELSE {v} END)")


def is_finite(c: str | Column) -> Column:
    """True for a non-null value that is neither NaN nor +/-Infinity."""
    c = col(c).cast("double")
    return c.isNotNull() & ~F.isnan(c) & (c != F.lit(_POS_INF)) & (c != F.lit(_NEG_INF))


def format_pattern(c: str | Column, pattern: str) -> Column:
    """Format a number with a decimal pattern (HALF_EVEN on the exact value)."""
    return F.call_function("format_number", col(c), F.lit(pattern))


def round_half_even(c: str | Column, places: int) -> Column:
    """Round half-to-even on the exact binary value, as Python's ``round``.

    ``format_number`` with a pattern formats the exact double with
    HALF_EVEN rounding; non-finite values pass through unchanged.
    """
    c = col(c).cast("double")
    pattern = "0" if places == 0 else "0." + "0" * places
    return F.when(is_finite(c), format_pattern(c, pattern).cast("double")).otherwise(c)


# SQL text removing leading and trailing Unicode white space from {0}.
SQL_STRIP = "regexp_replace({0}, '(?U)^\\\\s+|\\\\s+$', '')"


def strip(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def blank_to_null(c: str | Column) -> Column:
    s = strip(c)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def day_after_utc(as_of: str | _dt.date) -> Column:
    """The UTC instant at the start of the day after ``as_of``."""
    d = _dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    nxt = d + _dt.timedelta(days=1)
    return F.lit(_dt.datetime(nxt.year, nxt.month, nxt.day, tzinfo=_dt.timezone.utc))


def to_date_value(as_of: str | _dt.date) -> _dt.date:
    return _dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of


def add_months_literal(as_of: str | _dt.date, months: int) -> _dt.date:
    """Shift a date by calendar months, the day clamped to the month's end."""
    d = to_date_value(as_of)
    total = d.year * 12 + (d.month - 1) + months
    y, m = divmod(total, 12)
    m += 1
    last = calendar.monthrange(y, m)[1]
    return _dt.date(y, m, min(d.day, last))
