"""Market regime: index returns and volatility levels joined to the bars.

Each market has a market index, a sector index and a volatility index. Index
tables hold one row per symbol and trading day, so the regime table is bounded
by (symbols x calendar days) and is broadcast to the bars, never shuffled
against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.exprs import add_months_literal, sql_fdiv, to_date_value

# Index symbols per market and role (market, sector, volatility).
INDEX_ROLES = [
    ("india", "market", "^NSEI"),
    ("india", "sector", "^NSEBANK"),
    ("india", "volatility", "^INDIAVIX"),
    ("us", "market", "SPY"),
    ("us", "sector", "QQQ"),
    ("us", "volatility", "^VIX"),
]

REGIME_COLUMNS = ["market_return", "sector_return", "vix_level", "market_cum20"]

# Neutral values used when a market has no recent index data.
REGIME_DEFAULTS = {"market_return": 0.0, "sector_return": 0.0, "vix_level": 15.0, "market_cum20": 0.0}


def market_of(ticker_col) -> F.Column:
    """'india' for tickers ending .NS or .BO (any case), else 'us'."""
    t = F.upper(ticker_col)
    return F.when(t.endswith(".NS") | t.endswith(".BO"), F.lit("india")).otherwise(F.lit("us"))


def index_roles(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(INDEX_ROLES, "market string, role string, symbol string")


def market_regime(index_bars: DataFrame, cum_window: int = 20) -> DataFrame:
    """Daily market return, sector return, volatility level and 20-row return sum.

    Returns are taken on each symbol's own calendar over its non-null closes.
    One row per market and date on which any of its symbols has a row.
    """
    spark = index_bars.sparkSession
    idx = (
        index_bars.selectExpr("symbol", "date", "CASE WHEN isnan(close) THEN CAST(NULL AS DOUBLE) ELSE close END AS close")
        .dropDuplicates(["symbol", "date"])
        .join(F.broadcast(index_roles(spark)), "symbol")
    )
    w = "PARTITION BY symbol ORDER BY date"
    valid = idx.filter("close IS NOT NULL").selectExpr(
        "*", f"row_number() OVER ({w}) AS _n", f"({sql_fdiv('close', f'lag(close, 1) OVER ({w})')} - 1) * 100 AS ret")
    valid = valid.selectExpr(
        "*", f"CASE WHEN _n >= {cum_window + 1} THEN sum(ret) OVER ({w} ROWS BETWEEN {cum_window - 1} PRECEDING "
             "AND CURRENT ROW) END AS cum")
    nulls = idx.filter("close IS NULL").selectExpr(
        "symbol", "date", "close", "market", "role", "CAST(NULL AS INT) AS _n", "CAST(NULL AS DOUBLE) AS ret",
        "CAST(NULL AS DOUBLE) AS cum")
    rows = valid.unionByName(nulls)
    return rows.groupBy("market", "date").agg(
        F.expr("max(CASE WHEN role = 'market' THEN ret END) AS market_return"),
        F.expr("max(CASE WHEN role = 'sector' THEN ret END) AS sector_return"),
        F.expr("max(CASE WHEN role = 'volatility' THEN close END) AS vix_level"),
        F.expr("max(CASE WHEN role = 'market' THEN cum END) AS market_cum20"),
    )


def attach_regime(bars: DataFrame, regime: DataFrame, mode: str = "india") -> DataFrame:
    """Left-join regime columns to the bars on the exact date.

    ``mode='india'`` gives every ticker the Indian indices; ``'per_market'``
    gives each ticker its own market's. Adds ``relative_strength`` when the
    bars carry ``price_momentum_20d``.
    """
    cols = ["date", *REGIME_COLUMNS]
    if mode == "india":
        r = regime.filter(F.col("market") == "india").select(*cols)
        out = bars.join(F.broadcast(r), "date", "left")
    elif mode == "per_market":
        r = regime.select("market", *cols).withColumnRenamed("market", "_mkt")
        b = bars.withColumn("_mkt", market_of(F.col("ticker")))
        out = b.join(F.broadcast(r), ["_mkt", "date"], "left").drop("_mkt")
    else:
        raise ValueError(f"unknown regime mode {mode!r}")
    if "price_momentum_20d" in out.columns:
        out = out.withColumn("relative_strength", F.col("price_momentum_20d") - F.col("market_cum20"))
    return out.drop("market_cum20")


def latest_market_regime(index_bars: DataFrame, as_of="2025-12-31", months: int = 3) -> DataFrame:
    """Per market, the latest non-null value of each regime column as of a date.

    Index rows are cut to the trailing ``months`` first, so the window's first
    return is NULL. Missing values fall back to neutral defaults.
    """
    end = to_date_value(as_of)
    start = add_months_literal(end, -months)
    cut = index_bars.filter((F.col("date") > F.lit(start)) & (F.col("date") <= F.lit(end)))
    reg = market_regime(cut)
    latest = reg.groupBy("market").agg(*[
        F.expr(f"max_by({c}, CASE WHEN {c} IS NOT NULL THEN date END) AS {c}") for c in REGIME_COLUMNS
    ])
    markets = index_roles(index_bars.sparkSession).select("market").distinct()
    out = markets.join(latest, "market", "left")
    return out.selectExpr("market", *[f"coalesce({c}, {REGIME_DEFAULTS[c]}) AS {c}" for c in REGIME_COLUMNS])


def latest_regime(index_bars: DataFrame, tickers: DataFrame, as_of="2025-12-31", months: int = 3) -> DataFrame:
    """Each ticker's latest regime values of its own market as of a date."""
    latest = latest_market_regime(index_bars, as_of, months)
    t = tickers.select("ticker").withColumn("market", market_of(F.col("ticker")))
    return t.join(F.broadcast(latest), "market", "left").select("ticker", "market", *REGIME_COLUMNS)
