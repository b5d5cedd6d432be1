"""Alerts as bars land, corrected bars, and files that come in any order."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from marketframe.operators.risk import price_snapshot, price_zscore, risk_flags
from marketframe.sources.bars import clean_bars, restated_bars, trailing_period
from marketframe.streaming.alerts import risk_alerts_stream
from marketframe.streaming.collect import collect_bars, read_quarantine
from tests.helpers import assert_same_rows, spark_rows
from tests.test_streams import _split

LANDED = "ticker string, Date string, Open double, High double, Low double, Close double, Volume long, landed_at timestamp"


def landed(ticker: str, day: dt.date, close: float, volume: int, hour: int = 0) -> tuple:
    return ticker, f"{day} 00:00:00-05:00", close, close, close, close, volume, dt.datetime(2025, 6, 1, hour)


@pytest.mark.parametrize("order", [1, -1])
def test_files_in_any_order_give_the_same_tables(spark, small_dir, tmp_path, order):
    source = os.path.join(small_dir, "bar_landing.parquet")
    (tmp_path / "parts").mkdir()
    (tmp_path / "landing").mkdir()
    files = _split(source, "landed_at", 3, str(tmp_path / "parts"), "bar_landing")
    for f in files[::order]:
        os.rename(f, tmp_path / "landing" / os.path.basename(f))
        got = risk_alerts_stream(spark, f"{tmp_path}/landing/*.parquet", f"{tmp_path}/alerts", f"{tmp_path}/alerts/ckpt")
        collected = collect_bars(spark, f"{tmp_path}/landing/*.parquet", f"{tmp_path}/bars", f"{tmp_path}/bars/ckpt")
    bars = clean_bars(spark.read.parquet(source))
    assert_same_rows(spark_rows(collected), spark_rows(bars), ["ticker", "date"])

    alerts = spark_rows(got)
    as_of = max(r["date"] for r in spark_rows(bars.selectExpr("max(date) date")))
    nothing = spark.createDataFrame([], "ticker string, status string, pe_ratio double, debt_to_equity double, current_price double, high_52w double")
    for day in (as_of, as_of - dt.timedelta(days=200)):
        recent = trailing_period(bars, day)
        last = recent.groupBy("ticker").agg({"date": "max"}).toDF("ticker", "last").filter(f"last = date'{day}'")
        want = risk_flags(last, price_snapshot(recent), nothing).selectExpr("ticker", f"date'{day}' date", "inline(flags)")
        assert_same_rows([a for a in alerts if a["date"] == day], spark_rows(want), ["ticker", "date", "code"])


def test_a_late_bar_withdraws_an_alert(spark, tmp_path):
    first = dt.date(2025, 1, 1)
    days = [first + dt.timedelta(days=i) for i in range(21)]
    rows = [landed("A", d, 10.0, 100) for d in days[:20] if d != days[18]] + [landed("A", days[20], 10.0, 1000), landed("", first, 1.0, 1)]
    spark.createDataFrame(rows, LANDED).write.parquet(f"{tmp_path}/in/a")
    args = (f"{tmp_path}/in/*", f"{tmp_path}/out", f"{tmp_path}/ckpt")
    assert [(r.date, r.code) for r in risk_alerts_stream(spark, *args).collect()] == [(days[20], "volume_spike")]
    assert [r.reason for r in read_quarantine(spark, f"{tmp_path}/out").collect()] == ["missing ticker"]
    spark.createDataFrame([landed("A", days[18], 10.0, 100_000)], LANDED).write.parquet(f"{tmp_path}/in/b")
    assert [(r.date, r.code) for r in risk_alerts_stream(spark, *args).collect()] == [(days[18], "volume_spike")]


def test_equal_closes_are_not_above_their_mean(spark):
    bars = spark.createDataFrame([("A", dt.date(2025, 1, 1) + dt.timedelta(days=i), 0.1, 1) for i in range(60)], "ticker string, date date, close double, volume long")
    assert [tuple(r) for r in price_zscore(price_snapshot(bars)).collect()] == [("A", None, "below", False)]


def test_restated_bars(spark):
    day = dt.date(2025, 1, 2)
    rows = [landed("A", day, 1.0, 5, 1), landed("A", day, 2.0, 5, 2), landed("A", day, 2.0, 5, 3), landed("A", day, None, 5, 4),
            landed("B", day, 1.0, 5, 1), landed("B", day, 2.0, 5, 2), landed("B", day, 1.0, 5, 3), landed("C", day, 1.0, 5, 1), landed("C", day, 1.0, 6, 2)]
    got = sorted(map(tuple, restated_bars(spark.createDataFrame(rows, LANDED)).collect()))
    assert got == [("A", day, 1.0, 5, 2.0, 2.0, 2.0, 2.0, 5, dt.datetime(2025, 6, 1, 3)), ("C", day, 1.0, 5, 1.0, 1.0, 1.0, 1.0, 6, dt.datetime(2025, 6, 1, 2))]
