"""Unit tests on small frames built here, covering thresholds and edge rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from marketframe.operators import evaluation as ev
from marketframe.operators import features as feat
from marketframe.operators import indicators as ind
from marketframe.operators import recurrences as rec
from marketframe.operators import risk
from marketframe.operators.ingest import bars_from_arrays

BAR_SCHEMA = "ticker string, date date, open double, high double, low double, close double, volume bigint"


def bars_df(spark, closes, volumes=None, ticker="T", highs=None, lows=None):
    start = dt.date(2024, 1, 1)
    volumes = volumes or [100] * len(closes)
    rows = []
    for i, c in enumerate(closes):
        h = highs[i] if highs else c + 1
        lo = lows[i] if lows else c - 1
        rows.append((ticker, start + dt.timedelta(days=i), c, h, lo, c, volumes[i]))
    return spark.createDataFrame(rows, BAR_SCHEMA)


def by_pos(df, col):
    return [r[col] for r in df.orderBy("date").collect()]


def test_ema_example(spark):
    out = rec.add_recurrences(bars_df(spark, [13.0, 26.0]), ["ema"])
    vals = by_pos(out, "ema_12")
    assert vals[0] == 1.0
    assert abs(vals[1] - 15 / 26) < 1e-12


def test_volume_momentum_zero_base(spark):
    vols = [0, 5, 5, 5, 5, 10, 5, 5, 5, 5, 0]
    out = ind.volume_momentum(bars_df(spark, [10.0] * 11, vols))
    vals = by_pos(out, "volume_momentum_5d")
    assert vals[:5] == [None] * 5
    assert vals[5] == math.inf
    assert vals[10] == -100.0
    out0 = ind.volume_momentum(bars_df(spark, [10.0] * 6, [0, 1, 1, 1, 1, 0]))
    assert by_pos(out0, "volume_momentum_5d")[5] is None


def test_volatility_ratio_warmup(spark):
    closes = [100 + (i % 7) - (i % 3) for i in range(70)]
    vals = by_pos(ind.volatility(bars_df(spark, [float(c) for c in closes])), "volatility_ratio")
    assert vals[59] is None
    assert vals[60] is not None


def test_forward_label_examples(spark):
    closes = [100.0] + [100.0] * 13 + [104.0]
    got = by_pos(ind.forward_label(bars_df(spark, closes)), "label")
    assert got[0] == 1
    for end, want in [(103.0, None), (97.0, None), (96.0, 0)]:
        got = by_pos(ind.forward_label(bars_df(spark, [100.0] * 14 + [end])), "label")
        assert got[0] == want


def test_min_history_and_panel_drops_short_tickers(spark):
    from marketframe.sources.bars import min_history

    b = bars_df(spark, [10.0] * 59, ticker="A").unionByName(bars_df(spark, [10.0] * 60, ticker="B"))
    assert [(r["ticker"], r["bars"]) for r in min_history(b).collect()] == [("A", 59)]


def test_stochastic_and_rsi_ranges(spark):
    closes = [100 + 10 * math.sin(i / 3) for i in range(120)]
    b = bars_df(spark, closes)
    s = ind.stochastic(b).collect()
    r = rec.add_recurrences(b, ["rsi", "adx"]).collect()
    for row in s:
        for c in ["stochastic_k", "stochastic_d"]:
            assert row[c] is None or 0 <= row[c] <= 100
    for row in r:
        for c in ["rsi_14", "rsi_21", "adx"]:
            assert row[c] is None or 0 <= row[c] <= 100


def test_features_do_not_depend_on_future_bars(spark, small_dir):
    from marketframe.plans import inputs as inp

    bars = inp.bars(spark, small_dir)
    idx = inp.index_bars(spark, small_dir)
    cut = dt.date(2024, 6, 28)
    past = feat.feature_rows(bars.filter(F.col("date") <= F.lit(cut)), idx).filter(F.col("date") <= F.lit(cut - dt.timedelta(days=40)))
    full = feat.feature_rows(bars, idx).filter(F.col("date") <= F.lit(cut - dt.timedelta(days=40)))
    cols = ["rsi_14", "macd_signal", "adx", "obv_ratio", "volatility_ratio", "stochastic_d", "ema_26"]
    a = {(r["ticker"], r["date"]): r for r in past.select("ticker", "date", *cols).collect()}
    b = {(r["ticker"], r["date"]): r for r in full.select("ticker", "date", *cols).collect()}
    shared = set(a) & set(b)
    assert shared
    for k in shared:
        for c in cols:
            x, y = a[k][c], b[k][c]
            assert (x is None and y is None) or abs(x - y) <= 1e-9 * max(1.0, abs(y)), (k, c, x, y)


def test_zscore_volume_spike_and_flags(spark):
    snap = spark.createDataFrame(
        [("A", 106, 300, 1.0, [10.0] * 9 + [20.0], [100] * 29 + [300]),
         ("B", 0, 5, None, [10.0] * 9, [0])],
        "ticker string, avg_volume_30d bigint, latest_volume bigint, price_change_6m double, "
        "price_history array<double>, volume_history array<bigint>")
    z = {r["ticker"]: r for r in risk.price_zscore(snap).collect()}
    assert abs(z["A"]["z"] - 3.0) < 1e-12 and z["A"]["side"] == "above" and z["A"]["is_anomaly"]
    assert z["B"]["z"] is None and z["B"]["side"] is None and not z["B"]["is_anomaly"]
    v = {r["ticker"]: r for r in risk.volume_spike(snap).collect()}
    assert v["A"]["volume_ratio"] == 2.83 and v["A"]["is_spike"]
    assert v["B"]["volume_ratio"] is None and not v["B"]["is_spike"]
    fund = spark.createDataFrame(
        [("A", "ok", 50.0, 2.0, 70.0, 100.0)],
        "ticker string, status string, pe_ratio double, debt_to_equity double, current_price double, high_52w double")
    tickers = spark.createDataFrame([("A",), ("B",)], "ticker string")
    flags = {r["ticker"]: r for r in risk.risk_flags(tickers, snap, fund).collect()}
    assert [f["code"] for f in flags["A"]["flags"]] == ["price_zscore", "volatility", "volume_spike"]
    assert flags["A"]["risk_level"] == "HIGH"
    assert flags["B"]["flags"] == [] and flags["B"]["risk_level"] == "LOW" and flags["B"]["status"] == "missing"


def test_time_split_example(spark):
    rows = [("T", dt.date(2024, 1, 1) + dt.timedelta(days=i)) for i in range(10)]
    df = spark.createDataFrame(rows, "ticker string, date date")
    got = ev.time_split(df).groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in got} == {"train": 9, "test": 1}


def test_roc_auc_against_pairs(spark):
    import random

    rnd = random.Random(7)
    rows = [("s", rnd.choice([0, 1]), round(rnd.random(), 2)) for _ in range(400)]
    df = spark.createDataFrame(rows, "split string, label int, prob_up double")
    pos = [p for _, y, p in rows if y == 1]
    neg = [p for _, y, p in rows if y == 0]
    want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    got = ev.roc_auc(df).collect()[0]["auc"]
    assert abs(got - want) < 1e-12


def test_calibration_example_and_fit(spark):
    df = spark.createDataFrame([("T", dt.date(2024, 1, 1), 0.5)], "ticker string, date date, prob_up double")
    r = ev.apply_calibration(df).collect()[0]
    assert abs(r["prob_cal"] - 0.4925) < 1e-4 and r["predicted_cal"] == 0
    import random

    rnd = random.Random(3)
    rows = []
    for _ in range(500):
        p = round(rnd.uniform(0.05, 0.95), 2)
        rows.append((p, 1 if rnd.random() < p ** 1.5 else 0))
    scored = spark.createDataFrame(rows, "prob_up double, label int")
    fit = ev.fit_calibration(scored).collect()[0]
    best = fit["log_loss"]
    for da in (-0.05, 0.05):
        for db in (-0.05, 0.05):
            other = ev.calibration_loss(scored, fit["a"] + da, fit["b"] + db).collect()[0]["log_loss"]
            assert other >= best - 1e-9


def test_bars_from_arrays_rejects_short_or_unequal(spark):
    h = spark.createDataFrame([
        ("OK", [1.0] * 60, [2.0] * 60, [0.5] * 60, [10.0] * 60),
        ("SHORT", [1.0] * 59, [2.0] * 59, [0.5] * 59, [10.0] * 59),
        ("UNEQUAL", [1.0] * 60, [2.0] * 59, [0.5] * 60, [10.0] * 60),
    ], "ticker string, price_history array<double>, high_history array<double>, low_history array<double>, "
       "volume_history array<double>")
    out = bars_from_arrays(h).collect()
    assert {r["ticker"] for r in out} == {"OK"} and len(out) == 60
    assert all(r["open"] == r["close"] for r in out)


@pytest.mark.parametrize("n", [1, 2])
def test_label_balance(spark, n):
    df = spark.createDataFrame([(1,)] * n + [(0,)] * 3, "label int")
    r = feat.label_balance(df).collect()[0]
    assert r["up"] == n and r["down"] == 3 and r["suggested_weight"] == 3 / n
