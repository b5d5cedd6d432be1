"""Reading the raw tables of a data folder, with their expected schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS = {
    "listings": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("exchange", T.StringType()),
    ]),
    "bar_landing": T.StructType([
        T.StructField("ticker", T.StringType()),
        T.StructField("Date", T.StringType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Volume", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]),
    "index_bars": T.StructType([
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("close", T.DoubleType()),
    ]),
    "company_info": T.StructType([
        T.StructField("ticker", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("info", T.StringType()),
    ]),
    "news_feeds": T.StructType([
        T.StructField("feed_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("feed_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("xml", T.StringType()),
    ]),
    "lexicon": T.StructType([
        T.StructField("token", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("valence", T.DoubleType()),
    ]),
    "search_log": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("q", T.StringType()),
        T.StructField("ticker", T.StringType()),
    ]),
    "memos": T.StructType([
        T.StructField("memo_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("memo", T.StringType()),
    ]),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one raw table and check it carries the expected columns."""
    df = spark.read.parquet(table_path(base_dir, name))
    expected = SCHEMAS.get(name)
    if expected is not None:
        require_columns(df, expected.fieldNames(), name)
    return df


def require_columns(df: DataFrame, required: list[str], what: str = "input") -> None:
    """Fail with the list of missing required columns."""
    have = set(df.columns)
    missing = [c for c in required if c not in have]
    if missing:
        raise ValueError(f"{what} is missing required columns: {', '.join(missing)}")
