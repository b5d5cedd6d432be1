"""Collection bookkeeping: the ledger, the pending work list and array histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.exprs import strip


def collection_ledger(tickers: DataFrame, bars: DataFrame) -> DataFrame:
    """Per requested ticker: completed with bar count and date range, or failed."""
    per = bars.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    j = tickers.select("ticker").join(per, "ticker", "left")
    done = F.col("_rows").isNotNull()
    return j.select(
        "ticker",
        F.when(done, "completed").otherwise("failed").alias("status"),
        F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        "first_date", "last_date",
    )


def pending_tickers(tickers: DataFrame, landing: DataFrame, stop_at) -> DataFrame:
    """Requested tickers with no landed row (valid or not) at or before ``stop_at``."""
    done = landing.filter(F.col("landed_at") <= F.lit(stop_at)).select(strip("ticker").alias("ticker")).distinct()
    return tickers.join(done, "ticker", "left_anti").select("ticker", "first_seq")


def bars_from_arrays(histories: DataFrame, min_len: int = 60) -> DataFrame:
    """Rows from per-ticker close, high, low and volume arrays of equal length >= min_len.

    Open is set to close. Tickers with shorter or unequal arrays give no rows.
    """
    n = F.size("price_history")
    ok = (
        (n >= min_len)
        & (F.size("high_history") == n)
        & (F.size("low_history") == n)
        & (F.size("volume_history") == n)
    )
    z = histories.filter(ok).select(
        "ticker",
        F.posexplode(F.arrays_zip(
            F.col("price_history").alias("close"), F.col("high_history").alias("high"),
            F.col("low_history").alias("low"), F.col("volume_history").alias("volume"),
        )).alias("pos", "z"),
    )
    return z.select(
        "ticker", F.col("pos").cast("int"),
        F.col("z.close").cast("double").alias("open"), F.col("z.high").cast("double").alias("high"),
        F.col("z.low").cast("double").alias("low"), F.col("z.close").cast("double").alias("close"),
        F.col("z.volume").cast("double").alias("volume"),
    )
