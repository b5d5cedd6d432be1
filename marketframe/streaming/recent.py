"""Each user's most recently picked tickers, maintained from the search stream.

Search events arrive in server-receive order, some of them very late and some
delivered twice. Each micro-batch drops repeated event ids and reduces its events
to the latest client time per (user, ticker), then merges these into the per-user
top list. An event that comes again in a later batch changes nothing, as only the
latest time of a pair counts. Because that time only grows, the new top list of a
user is the top of (old top list + updated pairs), so no event is too late and no
state is kept besides the lists.

Each batch writes a complete snapshot under its batch id; a replayed batch
rewrites the same snapshot from the previous one, so restarts are safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.operators.search import top_recent
from marketframe.sources.tables import SCHEMAS

LIST_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("rank", T.IntegerType()),
    T.StructField("ticker", T.StringType()), T.StructField("last_ts", T.TimestampType()),
])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def snapshot_ids(spark: SparkSession, out_dir: str) -> list[int]:
    """Batch ids of the complete list snapshots written so far."""
    fs, p = _fs(spark, out_dir)
    if not fs.exists(p):
        return []
    ids = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("batch=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def read_recent(spark: SparkSession, out_dir: str) -> DataFrame:
    ids = snapshot_ids(spark, out_dir)
    if not ids:
        return spark.createDataFrame([], LIST_SCHEMA)
    return spark.read.schema(LIST_SCHEMA).parquet(f"{out_dir}/batch={ids[-1]}")


def _merge_batch(out_dir: str, n: int):
    def run(events: DataFrame, batch_id: int) -> None:
        spark = events.sparkSession
        picked = events.dropDuplicates(["event_id"]).filter("ticker IS NOT NULL")
        prev = [i for i in snapshot_ids(spark, out_dir) if i < batch_id]
        rows = picked.selectExpr("user_id", "ticker", "ts AS last_ts")
        if prev:
            old = spark.read.schema(LIST_SCHEMA).parquet(f"{out_dir}/batch={prev[-1]}")
            rows = rows.unionByName(old.select("user_id", "ticker", "last_ts"))
        merged = rows.groupBy("user_id", "ticker").agg(F.max("last_ts").alias("last_ts"))
        top_recent(merged, n).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    return run


def recent_searches_stream(spark: SparkSession, log: str, out_dir: str, checkpoint: str, n: int = 5,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every search event file not yet read; return the per-user list.

    ``log`` is a pattern such as ``/data/search_log*.parquet``; what it matches
    may be single files or folders of part files.
    """
    reader = spark.readStream.schema(SCHEMAS["search_log"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    q = (
        reader.parquet(log).writeStream
        .foreachBatch(_merge_batch(out_dir, n))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return read_recent(spark, out_dir)
