"""Jobs of bar collection: the ingest stream, its ledger and the work list."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators import ingest
from marketframe.plans import inputs as inp
from marketframe.sources import bars as bars_src
from marketframe.streaming import alerts, collect

# Default instant at which a collection run is taken to have stopped.
STOP_AT = dt.datetime(2025, 9, 1, 6, 0, 0, tzinfo=dt.timezone.utc)


def collect_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest all landed bars not yet processed, write the ledger, return the bars table."""
    out, bars = _collected(spark, base_dir)
    collect.write_ledger(inp.tickers(spark, base_dir), bars, inp.new_run(f"{out}/ledgers"))
    return bars


def _collected(spark: SparkSession, base_dir: str) -> tuple[str, DataFrame]:
    out = inp.stream_dir(spark, base_dir, "collected-bars")
    return out, collect.collect_bars(spark, f"{base_dir}/bar_landing*.parquet", out, f"{out}/checkpoint")


def quarantined_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed rows that collection has rejected, after ingesting what is new."""
    return collect.read_quarantine(spark, _collected(spark, base_dir)[0])


def collection_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger of all landed bars; it is written, with the failed tickers as a list of their own."""
    out = inp.new_run(inp.data_work_dir(spark, base_dir, "ledgers"))
    return collect.write_ledger(inp.tickers(spark, base_dir), inp.bars(spark, base_dir), out)


def pending_tickers(spark: SparkSession, base_dir: str, stop_at=STOP_AT) -> DataFrame:
    return ingest.pending_tickers(inp.tickers(spark, base_dir), inp.landing(spark, base_dir), stop_at)


def restated_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored bars that the vendor corrected later."""
    return bars_src.restated_bars(inp.landing(spark, base_dir))


def risk_alerts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take in all landed bars not yet read and return the alerts of every bar."""
    out = inp.stream_dir(spark, base_dir, "risk-alerts")
    return alerts.risk_alerts_stream(spark, f"{base_dir}/bar_landing*.parquet", out, f"{out}/checkpoint")
