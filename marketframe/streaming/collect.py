"""Incremental, restartable ingestion of landed vendor bars.

Landed files are read as a stream with an explicit schema. Each micro-batch
maps rows to the bar schema, sends invalid rows to a quarantine table with
the reason, keeps the first-landed valid row per (ticker, date), drops those
for which a copy that landed no later is stored, and appends the rest to the
bars table.

Files need not come in the order in which their rows landed: a stored bar whose
earlier copy turns up later stays in its file, and readers take the copy that
landed first. So nothing stored is ever rewritten.

Every write of a micro-batch is idempotent: quarantine rows go to a folder
named after the batch id (overwritten on replay) and bar rows are appended
only if they are missing, so a batch that is replayed after a failure, a restart
or a rerun over the same input adds nothing twice. The bars table is partitioned
by year, and the lookup of stored bars scans only the years the batch touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.columns import BAR_COLUMNS
from marketframe.operators.ingest import collection_ledger
from marketframe.session import path_exists
from marketframe.sources.bars import first_landed, invalid_reason, normalize_bars
from marketframe.sources.tables import SCHEMAS


BARS = "ticker string, date date, open double, high double, low double, close double, volume bigint, landed_at timestamp, year int"
QUARANTINE = (
    "ticker string, date_text string, open double, high double, low double, close double, volume bigint, "
    "landed_at timestamp, reason string, batch bigint"
)


def bars_path(out_dir: str) -> str:
    return f"{out_dir}/bars"


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that may have no rows or files yet."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def read_bars(spark: SparkSession, out_dir: str, first_year: int = 0, last_year: int = 9999) -> DataFrame:
    """The bars table, or some years of it."""
    stored = read_stored(spark, bars_path(out_dir), BARS).filter(F.col("year").between(first_year, last_year))
    return first_landed(stored).select(*BAR_COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every rejected row as it landed, with the reason and the batch that rejected it."""
    return read_stored(spark, f"{out_dir}/quarantine", QUARANTINE)


def store_batch(out_dir: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        landed = F.struct(*batch.columns).alias("landed")
        n = normalize_bars(batch.select("*", landed), "landed").persist()
        bad = n.filter("NOT valid OR coalesce(ticker, '') = ''").withColumn("reason", invalid_reason()).selectExpr(
            "landed.ticker", "landed.Date AS date_text", "landed.Open AS open", "landed.High AS high", "landed.Low AS low",
            "landed.Close AS close", "landed.Volume AS volume", "landed_at", "reason")
        bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        fresh = first_landed(n.filter("valid AND ticker <> ''"), "landed_at").withColumn("year", F.year("date"))
        target = bars_path(out_dir)
        years = fresh.agg(F.min("year").alias("lo"), F.max("year").alias("hi")).first()
        if years["lo"] is not None:
            stored = read_stored(spark, target, BARS).filter(F.col("year").between(years["lo"], years["hi"]))
            earliest = stored.groupBy("ticker", "date", "year").agg(F.min("landed_at").alias("stored_at"))
            fresh = fresh.join(earliest, ["ticker", "date", "year"], "left").filter("stored_at IS NULL OR landed_at < stored_at")
            fresh.select(*BAR_COLUMNS, "landed_at", "year").write.mode("append").partitionBy("year").parquet(target)
        n.unpersist()

    return run


def collect_bars(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest every landed file not yet processed.

    ``landing`` is a pattern such as ``/data/bar_landing*.parquet``; what it
    matches may be single files or folders of part files. Returns the bars
    table. Stopping and restarting at any point, running again over the same
    input, or files in another order yield the same table.
    """
    reader = spark.readStream.schema(SCHEMAS["bar_landing"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing)
    q = (
        stream.writeStream.foreachBatch(store_batch(out_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return read_bars(spark, out_dir)


def write_ledger(tickers: DataFrame, bars: DataFrame, out_dir: str) -> DataFrame:
    """Write the collection ledger and the failed tickers as their own list."""
    ledger = collection_ledger(tickers, bars)
    ledger.write.mode("overwrite").parquet(f"{out_dir}/ledger")
    spark = tickers.sparkSession
    stored = spark.read.parquet(f"{out_dir}/ledger")
    stored.filter(F.col("status") == "failed").select("ticker").write.mode("overwrite").json(f"{out_dir}/failed_tickers")
    return stored
