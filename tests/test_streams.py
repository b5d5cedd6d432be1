"""Streams survive stops and reruns: the final tables equal the batch results."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq

from marketframe.operators.search import recent_searches
from marketframe.sources.bars import clean_bars
from marketframe.streaming.collect import collect_bars, read_quarantine
from marketframe.streaming.recent import recent_searches_stream
from tests.helpers import assert_same_rows, spark_rows


def _split(src: str, order_col: str, parts: int, out_dir: str, stem: str) -> list[str]:
    table = pq.read_table(src)
    idx = sorted(range(table.num_rows), key=lambda i: table.column(order_col)[i].as_py())
    size = (len(idx) + parts - 1) // parts
    paths = []
    for p in range(parts):
        chunk = table.take(idx[p * size:(p + 1) * size])
        path = os.path.join(out_dir, f"{stem}-{p:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def test_bar_ingest_restarts_without_duplicates(spark, small_dir):
    landing = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="ingest-")
    files = _split(os.path.join(small_dir, "bar_landing.parquet"), "landed_at", 3, landing, "bar_landing")
    hidden = files[2] + ".later"
    os.rename(files[2], hidden)
    collect_bars(spark, f"{landing}/bar_landing*.parquet", work, f"{work}/ckpt", max_files_per_trigger=1)
    os.rename(hidden, files[2])
    collect_bars(spark, f"{landing}/bar_landing*.parquet", work, f"{work}/ckpt")
    # A rerun that lands the first file again under a new name adds nothing.
    pq.write_table(pq.read_table(files[0]), os.path.join(landing, "bar_landing-rerun.parquet"))
    got = collect_bars(spark, f"{landing}/bar_landing*.parquet", work, f"{work}/ckpt")
    want = clean_bars(spark.read.parquet(os.path.join(small_dir, "bar_landing.parquet")))
    assert_same_rows(spark_rows(got), spark_rows(want), ["ticker", "date"])
    quarantined = spark.read.parquet(f"{work}/quarantine")
    assert quarantined.filter("reason is null").count() == 0


def test_recent_searches_stream_restarts(spark, small_dir):
    logs = tempfile.mkdtemp(prefix="logs-")
    work = tempfile.mkdtemp(prefix="recent-")
    files = _split(os.path.join(small_dir, "search_log.parquet"), "received_at", 4, logs, "search_log")
    later = [f + ".later" for f in files[2:]]
    for f, h in zip(files[2:], later):
        os.rename(f, h)
    recent_searches_stream(spark, f"{logs}/search_log*.parquet", f"{work}/lists", f"{work}/ckpt",
                           max_files_per_trigger=1)
    for f, h in zip(files[2:], later):
        os.rename(h, f)
    got = recent_searches_stream(spark, f"{logs}/search_log*.parquet", f"{work}/lists", f"{work}/ckpt",
                                 max_files_per_trigger=1)
    want = recent_searches(spark.read.parquet(os.path.join(small_dir, "search_log.parquet")))
    assert_same_rows(spark_rows(got), spark_rows(want), ["user_id", "rank"])


def test_late_files_and_folder_tables(spark, small_dir, tmp_path):
    """Events that arrive in reverse order, as a table stored as a folder, give the same lists."""
    table = pq.read_table(os.path.join(small_dir, "search_log.parquet")).sort_by("received_at")
    (tmp_path / "search_log.parquet").mkdir()
    half = table.num_rows // 2
    args = (f"{tmp_path}/search_log*.parquet", f"{tmp_path}/lists", f"{tmp_path}/ckpt")
    for name, part in (("b", table.slice(half)), ("a", table.slice(0, half))):
        pq.write_table(part, tmp_path / "search_log.parquet" / f"{name}.parquet")
        got = recent_searches_stream(spark, *args)
    want = recent_searches(spark.read.parquet(os.path.join(small_dir, "search_log.parquet")))
    assert_same_rows(spark_rows(got), spark_rows(want), ["user_id", "rank"])


def test_collection_starts_with_a_batch_without_valid_rows(spark, tmp_path):
    landed = "ticker string, Date string, Open double, High double, Low double, Close double, Volume long, landed_at timestamp"
    at = dt.datetime(2025, 1, 2)
    args = (f"{tmp_path}/bar_landing*.parquet", f"{tmp_path}/out", f"{tmp_path}/ckpt")
    spark.createDataFrame([("A", "soon", 1.0, 1.0, 1.0, None, 5, at)], landed).write.parquet(f"{tmp_path}/bar_landing.parquet")
    assert collect_bars(spark, *args).count() == 0
    spark.createDataFrame([(" A ", "2025-01-01 00:00:00+05:30", 1.0, 2.0, 1.0, 2.0, 5, at)], landed).write.mode("append").parquet(f"{tmp_path}/bar_landing.parquet")
    assert [tuple(r) for r in collect_bars(spark, *args).collect()] == [("A", dt.date(2025, 1, 1), 1.0, 2.0, 1.0, 2.0, 5)]
    assert [(r.date_text, r.close, r.reason) for r in read_quarantine(spark, f"{tmp_path}/out").collect()] == [("soon", None, "unreadable date")]
