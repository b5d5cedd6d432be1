"""The feature panel: 34 technical and regime features plus the forward label.

The plan is: bars -> one hash exchange on ticker -> window indicators and the
label's ``lead`` -> the recurrence pass (same partitioning, no new exchange)
-> broadcast join of the bounded regime table -> filters. The whole panel
therefore shuffles the bars exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.columns import BAR_COLUMNS, DEAD_ZONE, FEATURE_COLUMNS, FORWARD_DAYS, INT_FEATURES
from marketframe.functions.exprs import round_half_even, sql_is_finite
from marketframe.operators.indicators import with_indicators
from marketframe.operators.recurrences import add_recurrences
from marketframe.operators.regime import REGIME_COLUMNS, attach_regime, latest_market_regime, market_of, market_regime
from marketframe.sources.bars import min_history, trailing_period

PANEL_COLUMNS = [*BAR_COLUMNS, *FEATURE_COLUMNS, "label"]


def feature_rows(bars: DataFrame, index_bars: DataFrame, mode: str = "india", min_bars: int = 60) -> DataFrame:
    """Every bar of tickers with at least ``min_bars`` bars, with features and label.

    Nothing is dropped yet; ``_error`` names a failed ticker's problem.
    """
    b = with_indicators(bars, label=True, horizon=FORWARD_DAYS, dead_zone_pct=DEAD_ZONE * 100)
    b = b.filter(F.col("_n") >= min_bars)
    b = add_recurrences(b)
    b = attach_regime(b, market_regime(index_bars), mode)
    return b


def complete_rows(rows: DataFrame) -> DataFrame:
    """Labelled rows whose 34 features are all present and not NaN (infinities stay)."""
    conds = ["label IS NOT NULL"] + [
        f"{c} IS NOT NULL" if c in INT_FEATURES else f"({c} IS NOT NULL AND NOT isnan({c}))" for c in FEATURE_COLUMNS
    ]
    return rows.filter(F.expr(" AND ".join(conds))).select(*PANEL_COLUMNS)


def engineer_features(bars: DataFrame, index_bars: DataFrame, mode: str = "india", min_bars: int = 60) -> DataFrame:
    """The training panel: bars, the 34 features and the label."""
    return complete_rows(feature_rows(bars, index_bars, mode, min_bars))


def error_tickers(rows: DataFrame) -> DataFrame:
    """Tickers whose feature computation failed, with the message."""
    return rows.filter(F.col("_error").isNotNull()).groupBy("ticker").agg(F.first("_error").alias("error"))


def null_audit(rows: DataFrame) -> DataFrame:
    """Missing (NULL or NaN) counts per feature and label over labelled rows."""
    labelled = rows.filter(F.col("label").isNotNull())
    cols = [*FEATURE_COLUMNS, "label"]
    aggs = [F.expr("count(1) AS _rows")]
    for c in cols:
        miss = f"{c} IS NULL" if c in INT_FEATURES or c == "label" else f"({c} IS NULL OR isnan({c}))"
        aggs.append(F.expr(f"count_if({miss}) AS `{c}`"))
    wide = labelled.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    long = wide.selectExpr("_rows", f"stack({len(cols)}, {stack}) as (column, missing)")
    return long.select(
        "column",
        F.col("missing").cast("bigint").alias("missing"),
        F.when(F.col("_rows") > 0, round_half_even(F.col("missing") * 100.0 / F.col("_rows"), 2))
        .otherwise(F.lit(0.0))
        .alias("pct"),
    )


def drop_nonfinite(features: DataFrame) -> DataFrame:
    """Rows whose 34 features are all finite, as model training needs."""
    return features.filter(F.expr(" AND ".join(sql_is_finite(c) for c in FEATURE_COLUMNS)))


def label_balance(features: DataFrame) -> DataFrame:
    """UP and DOWN counts and shares, an imbalance flag and a class weight."""
    agg = features.agg(
        F.count_if(F.col("label") == 1).alias("up"),
        F.count_if(F.col("label") == 0).alias("down"),
    )
    total = F.col("up") + F.col("down")

    def pct(c: str):
        return F.when(total > 0, F.col(c) * 100.0 / total).otherwise(F.lit(0.0))

    return agg.select(
        "up", "down", total.alias("total"),
        pct("up").alias("up_pct"), pct("down").alias("down_pct"),
    ).withColumns({
        "imbalanced": F.abs(F.col("up_pct") - F.col("down_pct")) > 15,
        "suggested_weight": F.col("down") / F.greatest(F.col("up"), F.lit(1)).cast("double"),
    })


def feature_manifest(features: DataFrame, skipped: DataFrame, errors: DataFrame) -> DataFrame:
    """A one-row manifest of the written panel.

    Built as a single aggregate over the tagged union of panel rows, skipped
    tickers and failed tickers, so nothing passes through the driver.
    """
    f = features.select(
        F.lit("f").alias("_k"), "ticker", "date", "label", F.lit(None).cast("bigint").alias("bars")
    )
    s = skipped.select(
        F.lit("s").alias("_k"), "ticker", F.lit(None).cast("date").alias("date"),
        F.lit(None).cast("int").alias("label"), F.col("bars").cast("bigint"),
    )
    e = errors.select(
        F.lit("e").alias("_k"), "ticker", F.lit(None).cast("date").alias("date"),
        F.lit(None).cast("int").alias("label"), F.lit(None).cast("bigint").alias("bars"),
    )
    k = F.col("_k")
    one = f.unionByName(s).unionByName(e).agg(
        F.count_if(k == "f").alias("total_rows"),
        F.countDistinct(F.when(k == "f", F.col("ticker"))).alias("unique_tickers"),
        F.min(F.when(k == "f", F.col("date"))).alias("start_date"),
        F.max(F.when(k == "f", F.col("date"))).alias("end_date"),
        F.count_if((k == "f") & (F.col("label") == 1)).alias("up"),
        F.count_if((k == "f") & (F.col("label") == 0)).alias("down"),
        F.sort_array(F.collect_list(F.when(k == "s", F.struct(F.col("ticker"), F.col("bars"))))).alias("skipped"),
        F.sort_array(F.collect_set(F.when(k == "e", F.col("ticker")))).alias("error_tickers"),
    )
    return one.select(
        F.array(*[F.lit(c) for c in FEATURE_COLUMNS]).alias("feature_cols"),
        F.col("total_rows").cast("bigint"),
        F.col("unique_tickers").cast("bigint"),
        F.lit(DEAD_ZONE).alias("dead_zone"),
        F.lit(FORWARD_DAYS).cast("int").alias("forward_days"),
        "start_date", "end_date",
        F.col("up").cast("bigint"), F.col("down").cast("bigint"),
        "skipped", "error_tickers",
    )


def skipped_tickers(bars: DataFrame, min_bars: int = 60) -> DataFrame:
    return min_history(bars, min_bars)


def latest_features(bars: DataFrame, index_bars: DataFrame, as_of="2025-12-31", months: int = 6,
                    min_bars: int = 60) -> DataFrame:
    """Each ticker's 34 features at its last bar of the trailing period.

    Warm-ups and recurrences start at the window's first bar. Regime columns
    come from the latest index values of the ticker's own market.
    """
    cut = trailing_period(bars, as_of, months)
    b = with_indicators(cut).filter(F.col("_n") >= min_bars)
    b = add_recurrences(b)
    last = b.filter((F.col("_r") == F.col("_n")) & (F.col("close") > 0))
    latest = latest_market_regime(index_bars, as_of)
    last = last.withColumn("market", market_of(F.col("ticker")))
    out = last.join(F.broadcast(latest), "market", "left")
    out = out.withColumn("relative_strength", F.col("price_momentum_20d") - F.col("market_cum20"))
    return out.select("ticker", "date", *FEATURE_COLUMNS)


def feature_vector(latest: DataFrame) -> DataFrame:
    """The model's ordered input array; NULL, NaN and infinities become 0."""
    vals = ", ".join(f"CASE WHEN {sql_is_finite(c)} THEN CAST({c} AS DOUBLE) ELSE 0.0 END" for c in FEATURE_COLUMNS)
    return latest.selectExpr("ticker", f"array({vals}) AS features")


__all__ = [
    "engineer_features", "feature_rows", "complete_rows", "error_tickers", "null_audit",
    "drop_nonfinite", "label_balance", "feature_manifest", "latest_features", "feature_vector",
    "REGIME_COLUMNS",
]
