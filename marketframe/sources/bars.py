"""Daily price bars: mapping landed vendor rows to the bar schema.

The vendor delivers bars with a local midnight plus offset (for example
``2024-03-04 00:00:00+05:30``); the trading date is the local date, so it is
read from the first ten characters and never shifted to UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.exprs import SQL_STRIP, add_months_literal, to_date_value

VALUES = ["open", "high", "low", "close", "volume"]
BAR_FIELDS = ["ticker", "date", *VALUES]


def normalize_bars(landing: DataFrame, *others: str) -> DataFrame:
    """Map every landed row to the bar schema and mark whether it is valid.

    ``others`` names further columns to keep.

    Keeps repeats: the result has exactly one row per landed row. A row is
    valid when its date parses and all four prices and the volume are present.
    """
    def price(c: str) -> str:
        return f"CASE WHEN isnan({c}) THEN CAST(NULL AS DOUBLE) ELSE CAST({c} AS DOUBLE) END AS {c.lower()}"

    out = landing.selectExpr(
        f"{SQL_STRIP.format('ticker')} AS ticker",
        "try_to_date(substring(`Date`, 1, 10), 'yyyy-MM-dd') AS date",
        *[price(c) for c in ["Open", "High", "Low", "Close"]],
        "CAST(Volume AS BIGINT) AS volume",
        "landed_at", *others,
    )
    valid = " AND ".join(f"{c} IS NOT NULL" for c in ["date", "open", "high", "low", "close", "volume"])
    return out.selectExpr("*", f"({valid}) AS valid")


def invalid_reason() -> F.Column:
    """Why a normalized row was rejected, NULL for a valid row."""
    return (
        F.when(F.col("ticker").isNull() | (F.col("ticker") == ""), F.lit("missing ticker"))
        .when(F.col("date").isNull(), F.lit("unreadable date"))
        .when(
            F.col("open").isNull() | F.col("high").isNull() | F.col("low").isNull() | F.col("close").isNull(),
            F.lit("missing or NaN price"),
        )
        .when(F.col("volume").isNull(), F.lit("missing volume"))
    )


def first_landed(valid_rows: DataFrame, *others: str) -> DataFrame:
    """One bar per (ticker, date): the valid row that landed first.

    ``others`` names further columns of that row to keep, such as
    ``landed_at``. Later copies, reruns and vendor corrections add nothing. Copies that
    landed at the same instant are identical, so any of them may be kept.
    The rows are hash-partitioned by ticker first, so the aggregation and
    the per-ticker windows that usually follow share one exchange.
    """
    rows = valid_rows.repartition("ticker")
    picked = rows.groupBy("ticker", "date").agg(
        F.expr(f"min_by(struct({', '.join([*VALUES, *others])}), landed_at) AS b"))
    return picked.selectExpr("ticker", "date", "b.*")


def clean_bars(landing: DataFrame) -> DataFrame:
    """The bars table built from the landing rows in one batch."""
    n = normalize_bars(landing)
    return first_landed(n.filter("valid AND ticker <> ''"))


def restated_bars(landing: DataFrame) -> DataFrame:
    """Bars whose latest valid copy differs from the first one, which the bars table keeps.

    A correction that a later copy takes back gives no row. Copies are folded
    into the first and the latest one before they are shuffled.
    """
    rows = normalize_bars(landing).filter("valid AND ticker <> ''")
    copy = f"struct({', '.join(VALUES)})"
    both = rows.groupBy("ticker", "date").agg(
        F.expr(f"min_by({copy}, landed_at) AS stored"), F.expr(f"max_by({copy}, landed_at) AS latest"), F.max("landed_at").alias("landed_at"))
    return both.filter("stored <> latest").selectExpr(
        "ticker", "date", "stored.close AS stored_close", "stored.volume AS stored_volume", "latest.*", "landed_at")


def landing_date_range(landing: DataFrame, as_of, months: int) -> DataFrame:
    """Pre-filter landed rows to a trailing date window before normalizing.

    ``Date`` starts with ``yyyy-MM-dd``, so a string range on it selects the
    same dates as the parsed date and can be pushed down to the Parquet scan.
    """
    end = to_date_value(as_of)
    start = add_months_literal(end, -months)
    import datetime as dt

    lo = (start + dt.timedelta(days=1)).isoformat()
    hi = (end + dt.timedelta(days=1)).isoformat()
    return landing.filter((F.col("Date") >= F.lit(lo)) & (F.col("Date") < F.lit(hi)))


def trailing_period(bars: DataFrame, as_of="2025-12-31", months: int = 6) -> DataFrame:
    """Bars dated after ``as_of`` minus ``months`` and on or before ``as_of``."""
    end = to_date_value(as_of)
    start = add_months_literal(end, -months)
    return bars.filter((F.col("date") > F.lit(start)) & (F.col("date") <= F.lit(end)))


def min_history(bars: DataFrame, n: int = 60) -> DataFrame:
    """Tickers with at least one bar but fewer than ``n``, with their bar counts."""
    counts = bars.groupBy("ticker").agg(F.count(F.lit(1)).alias("bars"))
    return counts.filter(F.col("bars") < n)


def panel_summary(bars: DataFrame) -> DataFrame:
    """One row: bar count, distinct tickers and the date range."""
    return bars.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("ticker").alias("tickers"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
