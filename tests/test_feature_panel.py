"""The written feature panel: one copy of its rows, failed tickers beside it, and its split by time."""

from __future__ import annotations

import datetime as dt
import os

from marketframe.functions.columns import FEATURE_COLUMNS, INT_FEATURES
from marketframe.operators.features import PANEL_COLUMNS
from marketframe.plans import market, modeling

DAY = dt.date(2025, 1, 1)


def feature_rows(spark, failed: str | None = None):
    """Ten days of the tickers A and B; the features of a failed one are missing."""
    values = [f"{'1' if c in INT_FEATURES else '1.5D'} AS {c}" for c in FEATURE_COLUMNS if c != "adx"]
    return spark.range(20).selectExpr(
        "if(id < 10, 'A', 'B') AS ticker", f"date_add(DATE'{DAY}', int(id % 10)) AS date", "1D AS open", "1D AS high", "1D AS low", "1D AS close",
        "5L AS volume", *values, "int(id % 2) AS label").selectExpr(
        "*", f"if(ticker = '{failed}', null, 1.5D) AS adx", f"if(ticker = '{failed}', 'ValueError: made up', null) AS _error")


def test_panel_rows_are_written_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(market.inp, "bars", lambda spark, base_dir: spark.createDataFrame([("C", DAY)], "ticker string, date date"))
    for failed, left in ((None, ["A", "B"]), ("B", ["A"])):
        monkeypatch.setattr(market, "feature_rows", lambda spark, base_dir, failed=failed: feature_rows(spark, failed))
        out = f"{tmp_path}/{failed}"
        panel = market.write_feature_panel(spark, "", out)
        assert panel.columns == PANEL_COLUMNS and panel.count() == 10 * len(left)
        assert sorted(os.listdir(out)) == ["error_tickers", "features", "manifest", "skipped_tickers"]
        (manifest,) = market.manifest_of(spark, out).collect()
        assert manifest.error_tickers == ([failed] if failed else []) and [tuple(s) for s in manifest.skipped] == [("C", 1)]


def test_the_split_leaves_the_panel_where_it_is(spark, monkeypatch):
    panel = feature_rows(spark).drop("_error").localCheckpoint()
    monkeypatch.setattr(modeling, "panel_table", lambda spark, base_dir: panel)
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for a large panel
    try:
        split = modeling.split_panel(spark, "")
        assert "SortMergeJoin" not in split._jdf.queryExecution().toString()
        assert {(r.date, r.split, r.split_date) for r in split.collect()} == {
            (DAY + dt.timedelta(d), "train" if d < 9 else "test", DAY + dt.timedelta(8)) for d in range(10)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
