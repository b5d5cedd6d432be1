"""The direction model finds a planted signal, and a reloaded model scores the same."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import numpy as np
from pyspark.sql import functions as F

from marketframe.functions.columns import FEATURE_COLUMNS, INT_FEATURES
from marketframe.operators import model as mdl


def planted_panel(spark):
    rnd = random.Random(11)
    rows = []
    start = dt.date(2024, 1, 1)
    for i in range(3000):
        vals = [rnd.choice([0, 1]) if c in INT_FEATURES else rnd.gauss(0, 1) for c in FEATURE_COLUMNS]
        signal = vals[FEATURE_COLUMNS.index("rsi_14")]
        label = 1 if signal + rnd.gauss(0, 0.5) > 0 else 0
        day = start + dt.timedelta(days=i // 10)
        rows.append((f"T{i % 10}", day, *vals, label))
    schema = "ticker string, date date, " + ", ".join(
        f"{c} {'int' if c in INT_FEATURES else 'double'}" for c in FEATURE_COLUMNS) + ", label int"
    panel = spark.createDataFrame(rows, schema)
    split_date = start + dt.timedelta(days=240)
    return panel.withColumns({
        "split": F.when(F.col("date") <= F.lit(split_date), "train").otherwise("test"),
        "split_date": F.lit(split_date),
    })


def test_planted_signal_is_found(spark):
    panel = planted_panel(spark)
    d = tempfile.mkdtemp(prefix="model-")
    manifest = mdl.train_direction_model(panel, d, max_rounds=8, patience=4).collect()[0]
    assert manifest["test_auc"] > 0.8 and 0 <= manifest["train_auc"] <= 1
    assert 1 <= manifest["rounds"] <= 8
    assert manifest["feature_cols"] == FEATURE_COLUMNS
    imp = spark.read.parquet(f"{d}/importance").orderBy("rank").collect()
    assert imp[0]["feature"] == "rsi_14" and len(imp) == 34
    first = {(r["ticker"], r["date"]): r["prob_up"] for r in mdl.score_panel(panel, mdl.load_model(d)).collect()}
    again = {(r["ticker"], r["date"]): r["prob_up"] for r in mdl.score_panel(panel, mdl.load_model(d)).collect()}
    assert first == again
    assert all(0 <= p <= 1 for p in first.values())


def test_calibration_and_metrics_read_stored_scores(spark, tmp_path, monkeypatch):
    panel, scored, score = planted_panel(spark).cache(), [], mdl.score_panel
    monkeypatch.setattr(mdl, "score_panel", lambda rows, model: scored.append(rows.count()) or score(rows, model))
    mdl.train_direction_model(panel, str(tmp_path), max_rounds=2, patience=1)
    assert scored == [3000] and spark.read.parquet(f"{tmp_path}/scores").count() == 3000


def test_early_stopping_fits_once_and_judges_every_round_exactly(spark, tmp_path, monkeypatch):
    panel, fits, fit = planted_panel(spark).cache(), [], mdl.fit_trees
    train, test = panel.filter("split = 'train'"), panel.filter("split = 'test'")
    monkeypatch.setattr(mdl, "fit_trees", lambda rows, rounds: fits.append(rounds) or fit(rows, rounds))
    monkeypatch.setattr(mdl, "stopping_round", lambda auc, patience: auc.selectExpr("3 AS best_round", "true AS stopped"))
    model, rounds = mdl.fit_with_early_stopping(train, train, test, f"{tmp_path}/probe", 6, 2)
    assert fits == [6] and rounds == 3
    again = fit(train, 3)
    assert model.toDebugString.split("\n")[1:] == again.toDebugString.split("\n")[1:]

    whole = fit(train, 6)
    want = {}
    for n in range(1, 7):
        scored = mdl.score_panel(test, mdl.first_rounds(whole, n)).join(test.select("ticker", "date", "label"), ["ticker", "date"]).toPandas()
        p, up = scored["prob_up"].to_numpy(), scored["label"].to_numpy() == 1
        pairs = p[up][:, None] - p[~up][None, :]
        want[n] = ((pairs > 0).sum() + (pairs == 0).sum() / 2) / pairs.size
    for size in (10_000, 200):  # in one group, and by ranges of the score
        monkeypatch.setattr(mdl, "SCORES_PER_GROUP", size)
        got = {r["round"]: r["auc"] for r in mdl.staged_auc(test, f"{tmp_path}/probe").collect()}
        assert got.keys() == want.keys() and np.allclose([got[n] for n in want], list(want.values()), atol=1e-4)


def test_training_uses_all_cores_and_does_not_depend_on_the_files(spark, monkeypatch):
    train = planted_panel(spark).filter("split = 'train'").cache()
    one, many = mdl.fit_trees(train.coalesce(1), 3), mdl.fit_trees(train.repartition(7), 3)
    assert one.toDebugString.split("\n")[1:] == many.toDebugString.split("\n")[1:]
    monkeypatch.setattr(mdl, "ROWS_PER_TASK", 100)
    sizes = mdl.spread(train.coalesce(1)).groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert len(sizes) == spark.sparkContext.defaultParallelism and sizes.max() < 1.5 * sizes.min()
