"""Jobs over the bars: indicators, regime and the feature panel.

Each job takes a session and the folder holding the raw tables and returns
a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.columns import BAR_COLUMNS
from marketframe.operators import features as feat
from marketframe.operators import indicators as ind
from marketframe.operators import recurrences as rec
from marketframe.operators import regime as reg
from marketframe.plans import inputs as inp
from marketframe.sources import bars as bars_src
from marketframe.sources.tables import SCHEMAS, require_columns

KEY = ["ticker", "date"]
MANIFEST_SCHEMA = (
    "feature_cols array<string>, total_rows bigint, unique_tickers bigint, dead_zone double, forward_days int, "
    "start_date date, end_date date, up bigint, down bigint, skipped array<struct<ticker:string,bars:bigint>>, "
    "error_tickers array<string>, created_at timestamp"
)


def _indicator(spark, base_dir, fn, cols) -> DataFrame:
    return fn(inp.bars(spark, base_dir)).select(*KEY, *cols)


def candle_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    return _indicator(spark, base_dir, ind.candle_shape, ["high_low_range", "close_to_high_ratio"])


def sma_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return _indicator(spark, base_dir, ind.sma_features, ["sma_20", "sma_50", "sma_cross"])


def bollinger_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return _indicator(spark, base_dir, ind.bollinger_bands,
                      ["bb_lower", "bb_middle", "bb_upper", "bb_width", "price_above_bb"])


def price_momentum(spark: SparkSession, base_dir: str) -> DataFrame:
    return _indicator(spark, base_dir, ind.price_momentum,
                      ["price_momentum_5d", "price_momentum_10d", "price_momentum_20d"])


def volume_momentum(spark: SparkSession, base_dir: str) -> DataFrame:
    return _indicator(spark, base_dir, ind.volume_momentum, ["volume_momentum_5d"])


def volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    return _indicator(spark, base_dir, ind.volatility, ["volatility_20d", "volatility_ratio"])


def volume_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    return _indicator(spark, base_dir, ind.volume_ratio, ["volume_ratio_20d"])


def stochastic(spark: SparkSession, base_dir: str) -> DataFrame:
    return _indicator(spark, base_dir, ind.stochastic, ["stochastic_k", "stochastic_d"])


def vwap_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    return _indicator(spark, base_dir, ind.vwap_distance, ["vwap_distance"])


def obv_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    return _indicator(spark, base_dir, ind.obv_ratio, ["obv_ratio"])


def forward_label(spark: SparkSession, base_dir: str) -> DataFrame:
    out = ind.forward_label(inp.bars(spark, base_dir))
    return out.filter(F.col("label").isNotNull()).select(*KEY, "label")


def _recurrence(spark, base_dir, which, cols) -> DataFrame:
    return rec.add_recurrences(inp.bars(spark, base_dir), which).select(*KEY, *cols)


def ema_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    return _recurrence(spark, base_dir, ["ema"], ["ema_12", "ema_26"])


def rsi(spark: SparkSession, base_dir: str) -> DataFrame:
    return _recurrence(spark, base_dir, ["rsi"], ["rsi_14", "rsi_21"])


def macd(spark: SparkSession, base_dir: str) -> DataFrame:
    return _recurrence(spark, base_dir, ["macd"], ["macd", "macd_signal", "macd_hist"])


def atr(spark: SparkSession, base_dir: str) -> DataFrame:
    return _recurrence(spark, base_dir, ["atr"], ["atr_14"])


def adx(spark: SparkSession, base_dir: str) -> DataFrame:
    return _recurrence(spark, base_dir, ["adx"], ["adx"])


def market_regime(spark: SparkSession, base_dir: str) -> DataFrame:
    return reg.market_regime(inp.index_bars(spark, base_dir))


def attach_regime(spark: SparkSession, base_dir: str, mode: str = "india") -> DataFrame:
    b = ind.price_momentum(inp.bars(spark, base_dir), periods=(20,))
    out = reg.attach_regime(b, reg.market_regime(inp.index_bars(spark, base_dir)), mode)
    return out.select(*KEY, "market_return", "sector_return", "vix_level", "relative_strength")


def latest_regime(spark: SparkSession, base_dir: str, as_of=inp.AS_OF) -> DataFrame:
    return reg.latest_regime(inp.index_bars(spark, base_dir), inp.tickers(spark, base_dir), as_of)


def normalize_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return bars_src.normalize_bars(inp.landing(spark, base_dir))


def trailing_period(spark: SparkSession, base_dir: str, as_of=inp.AS_OF, months: int = 6) -> DataFrame:
    return inp.recent_bars(spark, base_dir, as_of, months).select(*BAR_COLUMNS)


def min_history(spark: SparkSession, base_dir: str, n: int = 60) -> DataFrame:
    return bars_src.min_history(inp.bars(spark, base_dir), n)


def panel_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return bars_src.panel_summary(inp.bars(spark, base_dir))


def feature_rows(spark: SparkSession, base_dir: str, mode: str = "india") -> DataFrame:
    landing = inp.landing(spark, base_dir)
    require_columns(landing, SCHEMAS["bar_landing"].fieldNames(), "bar_landing")
    index = inp.index_bars(spark, base_dir)
    require_columns(index, SCHEMAS["index_bars"].fieldNames(), "index_bars")
    return feat.feature_rows(bars_src.clean_bars(landing), index, mode)


def feature_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training panel, computed from the raw tables (lazy)."""
    return feat.complete_rows(feature_rows(spark, base_dir))


def engineer_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and write the training panel with its manifest; return the written panel."""
    return write_feature_panel(spark, base_dir, inp.new_run(inp.data_work_dir(spark, base_dir, "features")))


def panel_run(spark: SparkSession, base_dir: str) -> str:
    """The folder of the latest complete run of ``engineer_features``, which runs first if there is none."""
    runs = inp.data_work_dir(spark, base_dir, "features")
    if (out := inp.latest_run(spark, runs, "manifest")) is None:
        out = inp.new_run(runs)
        write_feature_panel(spark, base_dir, out)
    return out


def panel_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The written training panel of this data folder, building it first when missing.

    Jobs that read the panel more than once (split, weights, scoring) use
    this table instead of recomputing the panel per read.
    """
    return spark.read.parquet(f"{panel_run(spark, base_dir)}/features")


def feature_panel_manifest_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """The manifest that ``engineer_features`` wrote beside the latest panel, read from its file."""
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{panel_run(spark, base_dir)}/manifest")


def write_feature_panel(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the panel, its manifest and the skipped and failed tickers; return the written panel.

    The panel rows are computed and written once, in the order of ticker and
    date that the indicators leave them in. Failed rows are counted on the way;
    only if there are any does a second pass list their tickers.
    """
    rows = feature_rows(spark, base_dir).select(*feat.PANEL_COLUMNS, "_error")
    failed = Observation()
    panel = feat.complete_rows(rows.observe(failed, F.count("_error").alias("rows")))
    panel.write.mode("overwrite").parquet(f"{out_dir}/features")
    errors = feat.error_tickers(rows) if failed.get["rows"] else spark.createDataFrame([], "ticker string, error string")
    errors.write.mode("overwrite").json(f"{out_dir}/error_tickers")
    skipped = bars_src.min_history(inp.bars(spark, base_dir), 60)
    skipped.write.mode("overwrite").json(f"{out_dir}/skipped_tickers")
    manifest = manifest_of(spark, out_dir).withColumn("created_at", F.current_timestamp())
    manifest.coalesce(1).write.option("ignoreNullFields", False).mode("overwrite").json(f"{out_dir}/manifest")
    return spark.read.parquet(f"{out_dir}/features")


def null_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.null_audit(feature_rows(spark, base_dir))


def drop_nonfinite(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.drop_nonfinite(feature_panel(spark, base_dir))


def label_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.label_balance(panel_table(spark, base_dir))


def feature_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The manifest of the latest written panel, computed from the tables of that run."""
    return manifest_of(spark, panel_run(spark, base_dir))


def manifest_of(spark: SparkSession, out_dir: str) -> DataFrame:
    return feat.feature_manifest(
        spark.read.parquet(f"{out_dir}/features"),
        spark.read.schema("ticker string, bars bigint").json(f"{out_dir}/skipped_tickers"),
        spark.read.schema("ticker string, error string").json(f"{out_dir}/error_tickers"))


def latest_features(spark: SparkSession, base_dir: str, as_of=inp.AS_OF, months: int = 6) -> DataFrame:
    b = inp.recent_bars(spark, base_dir, as_of, months)
    return feat.latest_features(b, inp.index_bars(spark, base_dir), as_of, months)


def feature_vector(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.feature_vector(latest_features(spark, base_dir))

