"""Jobs of today's research view: risk, news, valuation, verdict and the report.

``as_of`` is always explicit (default 2025-12-31); fundamentals are each
ticker's latest snapshot fetched by then, and price views use the trailing
six months of bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import news, report, risk, search, valuation
from marketframe.plans import inputs as inp
from marketframe.plans.modeling import predict_direction_trained
from marketframe.sources.tables import read_table


def price_snapshot(spark: SparkSession, base_dir: str, as_of=inp.AS_OF) -> DataFrame:
    return risk.price_snapshot(inp.recent_bars(spark, base_dir, as_of))


def price_zscore(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.price_zscore(price_snapshot(spark, base_dir))


def annualized_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.annualized_volatility(price_snapshot(spark, base_dir)).drop("_vol")


def volume_spike(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.volume_spike(price_snapshot(spark, base_dir)).drop("_ratio")


def normalize_fundamentals(spark: SparkSession, base_dir: str) -> DataFrame:
    return inp.fundamentals(spark, base_dir)


def _requested_fundamentals(spark, base_dir, tickers, as_of=inp.AS_OF) -> DataFrame:
    return inp.rekey(tickers, inp.latest_fundamentals(spark, base_dir, as_of))


def risk_flags(spark: SparkSession, base_dir: str, as_of=inp.AS_OF) -> DataFrame:
    """The risk table of every listed ticker, written and read back."""
    t = inp.tickers(spark, base_dir)
    out = risk.risk_flags(t, price_snapshot(spark, base_dir, as_of), _requested_fundamentals(spark, base_dir, t, as_of))
    return _written(spark, base_dir, out, "risk")


def _written(spark: SparkSession, base_dir: str, table: DataFrame, name: str) -> DataFrame:
    """Write a result to a folder of this run and read it back."""
    path = inp.new_run(inp.data_work_dir(spark, base_dir, name))
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def analyst_upside(spark: SparkSession, base_dir: str) -> DataFrame:
    return valuation.analyst_upside(inp.latest_fundamentals(spark, base_dir))


def sector_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    return valuation.sector_benchmark(inp.latest_fundamentals(spark, base_dir))


def valuation_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    return valuation.valuation_signals(inp.latest_fundamentals(spark, base_dir))


def size_leverage_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return valuation.size_leverage_bands(inp.latest_fundamentals(spark, base_dir))


def market_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    return search.market_tag(inp.universe(spark, base_dir))


def format_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    tags = market_tag(spark, base_dir).groupBy("ticker").agg(
        F.min("market").alias("market"), F.min("currency").alias("currency"))
    return valuation.format_amounts(inp.latest_fundamentals(spark, base_dir), tags)


# --- news -------------------------------------------------------------------

def _feeds(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "news_feeds")


def feed_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return news.feed_entries(_feeds(spark, base_dir))


def news_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return news.news_terms(inp.tickers(spark, base_dir), inp.universe(spark, base_dir))


def feed_head(spark: SparkSession, base_dir: str, as_of=inp.AS_OF) -> DataFrame:
    return news.feed_head(_feeds(spark, base_dir), as_of)


def relevant_headlines(spark: SparkSession, base_dir: str) -> DataFrame:
    return news.relevant_headlines(feed_head(spark, base_dir), news_terms(spark, base_dir))


def dedup_headlines(spark: SparkSession, base_dir: str) -> DataFrame:
    return news.dedup_headlines(relevant_headlines(spark, base_dir))


def headline_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    return news.headline_sentiment(dedup_headlines(spark, base_dir), read_table(spark, base_dir, "lexicon"))


def sentiment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return news.sentiment_summary(headline_sentiment(spark, base_dir), inp.tickers(spark, base_dir))


def top_headlines(spark: SparkSession, base_dir: str) -> DataFrame:
    return news.top_headlines(headline_sentiment(spark, base_dir), inp.tickers(spark, base_dir))


def news_sentiment(spark: SparkSession, base_dir: str, as_of=inp.AS_OF) -> DataFrame:
    """The full news job; writes the sentiment table and returns it."""
    out = news.news_sentiment(_feeds(spark, base_dir), inp.tickers(spark, base_dir), inp.universe(spark, base_dir),
                              read_table(spark, base_dir, "lexicon"), as_of)
    return _written(spark, base_dir, out, "sentiment")


# --- verdict and report --------------------------------------------------------

def _verdict_inputs(spark, base_dir, as_of=inp.AS_OF):
    # Per-ticker parts feed several joins; each is computed once and kept in
    # the checkpoint folder, so the raw tables are not rescanned per join.
    t = inp.tickers(spark, base_dir).checkpoint()
    latest = inp.latest_fundamentals(spark, base_dir, as_of).checkpoint()
    fund = inp.rekey(t, latest)
    snap = price_snapshot(spark, base_dir, as_of).checkpoint()
    rsk = risk.risk_flags(t, snap, fund)
    senti = news.news_sentiment(_feeds(spark, base_dir), t, inp.universe(spark, base_dir),
                                read_table(spark, base_dir, "lexicon"), as_of).checkpoint()
    upside = inp.rekey(t, valuation.analyst_upside(latest))
    signals = inp.rekey(t, valuation.valuation_signals(latest))
    verdict = valuation.rule_verdict(t, rsk, senti, upside, signals, fund)
    return dict(tickers=t, fundamentals=fund, snapshot=snap, risk=rsk, sentiment=senti, upside=upside,
                signals=signals, verdict=verdict)


def rule_verdict(spark: SparkSession, base_dir: str) -> DataFrame:
    return _verdict_inputs(spark, base_dir)["verdict"]


def chart_series(spark: SparkSession, base_dir: str, as_of=inp.AS_OF) -> DataFrame:
    recent = inp.recent_bars(spark, base_dir, as_of)
    return report.chart_series(inp.tickers(spark, base_dir), recent, risk.price_snapshot(recent))


def fact_sheet(spark: SparkSession, base_dir: str, as_of=inp.AS_OF) -> DataFrame:
    """Every figure behind the memo in one typed row per ticker, for screening and comparing companies."""
    parts = _verdict_inputs(spark, base_dir, as_of)
    parts["prediction"] = predict_direction_trained(spark, base_dir)
    parts["benchmark"] = inp.rekey(parts["tickers"], valuation.sector_benchmark(inp.latest_fundamentals(spark, base_dir, as_of)))
    return report.fact_sheet(parts)


def extract_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return report.extract_verdicts(read_table(spark, base_dir, "memos"))


def verdict_track_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """What prices did after the memos of each rating."""
    memos = read_table(spark, base_dir, "memos")
    rated = report.extract_verdicts(memos).select("memo_id", "verdict").join(memos, "memo_id")
    return report.verdict_track_record(rated.selectExpr("ticker", "to_date(created_at) AS day", "verdict"), inp.bars(spark, base_dir))


def report_rows(spark: SparkSession, base_dir: str, predictions: DataFrame | None = None,
                as_of=inp.AS_OF) -> DataFrame:
    """The research report of every requested ticker (lazy)."""
    parts = _verdict_inputs(spark, base_dir, as_of)
    t = parts["tickers"]
    recent = inp.recent_bars(spark, base_dir, as_of)
    if predictions is None:
        predictions = predict_direction_trained(spark, base_dir).checkpoint()
    parts.update(
        tags=search.market_tag(inp.universe(spark, base_dir)),
        prediction=predictions,
        chart=report.chart_series(t, recent, parts["snapshot"]),
    )
    return report.research_report(t, parts)


def research_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the report, write it as a table and as one JSON document per ticker."""
    return spark.read.parquet(f"{_write_report(spark, base_dir)}/table")


def _write_report(spark: SparkSession, base_dir: str) -> str:
    out = inp.new_run(inp.data_work_dir(spark, base_dir, "report"))
    report_rows(spark, base_dir).drop("prediction_status").write.parquet(f"{out}/table")
    report.render_memo(spark.read.parquet(f"{out}/table")).select("ticker", "json").write.parquet(f"{out}/json")
    return out


def report_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ticker's research report as one JSON document, from the table written with the report."""
    return spark.read.parquet(f"{_write_report(spark, base_dir)}/json")


def chart_from_closes(spark: SparkSession, base_dir: str, as_of=inp.AS_OF) -> DataFrame:
    """Chart points for the recent closes of every ticker, taken as lists without dates."""
    return report.chart_from_closes(price_snapshot(spark, base_dir, as_of), as_of)


def memo_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    r = report_rows(spark, base_dir)
    fund = inp.rekey(inp.tickers(spark, base_dir), inp.latest_fundamentals(spark, base_dir)).select(
        "ticker", "current_price", "analyst_target", "market_cap", "free_cash_flow")
    return report.memo_facts(r.join(fund, "ticker", "left"))


def render_memo(spark: SparkSession, base_dir: str) -> DataFrame:
    return report.render_memo(report_rows(spark, base_dir))
