"""Price, volatility and volume alerts for every bar, kept right as bars land.

A bar changes the alerts of its own date and of its ticker's next six months.
Each micro-batch stores its bars, then works out these alerts anew and writes
them to a folder named after the batch. Readers take the latest version of each
bar, so an alert that no longer holds disappears, and a batch that is replayed
after a stop writes the same folder again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators.risk import price_alerts
from marketframe.sources.bars import normalize_bars
from marketframe.sources.tables import SCHEMAS
from marketframe.streaming.collect import read_bars, read_stored, store_batch

ALERTS = "ticker string, date date, code string, value double, batch bigint"
MONTHS = 6


def _alert_batch(out_dir: str):
    store = store_batch(out_dir)

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store(batch, batch_id)
        # All bars of the batch count, also those stored before it was stopped.
        landed = normalize_bars(batch).filter("valid AND ticker <> ''")
        touched = landed.groupBy("ticker").agg(F.min("date").alias("first"), F.expr(f"add_months(max(date), {MONTHS})").alias("last")).persist()
        span = touched.agg(F.expr(f"year(add_months(min(first), {-MONTHS}))").alias("a"), F.year(F.max("last")).alias("b")).first()
        if span.a is not None:
            bars = read_bars(spark, out_dir, span.a, span.b).join(touched, "ticker").filter(f"date > add_months(first, {-MONTHS}) AND date <= last")
            found = price_alerts(bars).selectExpr("ticker", "date", "inline_outer(flags)").join(touched, "ticker").filter("date >= first")
            # A bar without alerts needs a row, with no code, only if it had some before.
            before = read_stored(spark, f"{out_dir}/alerts", ALERTS).filter(F.col("batch") < batch_id).selectExpr("ticker", "date", "true AS known").distinct()
            kept = found.join(before, ["ticker", "date"], "left").filter("code IS NOT NULL OR known")
            kept.select("ticker", "date", "code", "value").write.mode("overwrite").parquet(f"{out_dir}/alerts/batch={batch_id}")
        touched.unpersist()

    return run


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``ticker``, ``date``, ``code`` and ``value`` of all alerts that hold."""
    versions = read_stored(spark, f"{out_dir}/alerts", ALERTS).selectExpr("*", "max(batch) OVER (PARTITION BY ticker, date) AS latest")
    return versions.filter("batch = latest AND code IS NOT NULL").select("ticker", "date", "code", "value")


def risk_alerts_stream(spark: SparkSession, landing: str, out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read every landed file not yet processed and return the alerts of all bars.

    ``landing`` is a pattern of files or folders. The order of files, rows that
    come twice and stops at any point make no difference.
    """
    reader = spark.readStream.schema(SCHEMAS["bar_landing"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = reader.parquet(landing).writeStream.foreachBatch(_alert_batch(out_dir)).option(
        "checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return read_alerts(spark, out_dir)
