"""Shared inputs of the jobs, derived from the raw tables of a data folder."""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import search
from marketframe.session import path_exists, work_path
from marketframe.sources import bars as bars_src
from marketframe.sources import fundamentals as fund_src
from marketframe.sources.tables import read_table

AS_OF = "2025-12-31"
# Part of the name of every derived folder; raise it when a stored table changes its meaning.
LAYOUT = 2


def _fingerprint(spark: SparkSession, base_dir: str) -> str:
    """The data folder's path plus the names, sizes and times of its files."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(base_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files, entries = fs.listFiles(path, True), []
    while files.hasNext():
        st = files.next()
        entries.append(f"{st.getPath()}:{st.getLen()}:{st.getModificationTime()}")
    return "|".join([fs.makeQualified(path).toString(), str(LAYOUT), *sorted(entries)])


def data_work_dir(spark: SparkSession, base_dir: str, *parts: str) -> str:
    """A folder under the shared work folder for outputs derived from one state of a data folder.

    The key covers the folder's files, so new or changed inputs get a new folder.
    """
    digest = hashlib.sha1(_fingerprint(spark, base_dir).encode()).hexdigest()[:12]
    return work_path(spark, f"data-{digest}", *parts)


def stream_dir(spark: SparkSession, base_dir: str, name: str) -> str:
    """The folder of a stream over a data folder; it stays the same when files are added."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(base_dir)
    qualified = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return work_path(spark, f"stream-{hashlib.sha1(qualified.encode()).hexdigest()[:12]}", name)


def new_run(folder: str) -> str:
    """A new folder for one run of a job, so that results of earlier runs stay readable."""
    return f"{folder}/run-{time.time_ns():020d}-{uuid.uuid4().hex[:6]}"


def latest_run(spark: SparkSession, folder: str, last_step: str) -> str | None:
    """The folder of the latest run that completed ``last_step``, the last table it writes."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    runs = sorted((st.getPath().toString() for st in fs.listStatus(path)), reverse=True) if fs.exists(path) else []
    return next((r for r in runs if path_exists(spark, f"{r}/{last_step}/_SUCCESS")), None)


def landing(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "bar_landing")


def bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean bars table (first landed valid row per ticker and date)."""
    return bars_src.clean_bars(landing(spark, base_dir))


def recent_bars(spark: SparkSession, base_dir: str, as_of=AS_OF, months: int = 6) -> DataFrame:
    """Bars of the trailing period; the date range is pushed to the landing scan."""
    cut = bars_src.landing_date_range(landing(spark, base_dir), as_of, months)
    return bars_src.trailing_period(bars_src.clean_bars(cut), as_of, months)


def index_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "index_bars")


def listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "listings")


def universe(spark: SparkSession, base_dir: str) -> DataFrame:
    return search.load_universe(listings(spark, base_dir))


def universe_with_names(spark: SparkSession, base_dir: str) -> DataFrame:
    u = universe(spark, base_dir)
    return u.selectExpr("*", f"{search.sql_clean_name('name')} AS clean_name")


def tickers(spark: SparkSession, base_dir: str) -> DataFrame:
    return search.distinct_tickers(listings(spark, base_dir))


def fundamentals(spark: SparkSession, base_dir: str) -> DataFrame:
    return fund_src.normalize_fundamentals(read_table(spark, base_dir, "company_info"))


def latest_fundamentals(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    return fund_src.latest_fundamentals(fundamentals(spark, base_dir), as_of)


def rekey(requested: DataFrame, per_upper: DataFrame) -> DataFrame:
    """Give rows keyed by upper-cased ticker to each requested ticker."""
    req = requested.select("ticker", F.upper("ticker").alias("_u"))
    rows = per_upper.withColumnRenamed("ticker", "_u")
    return req.join(rows, "_u").drop("_u")
