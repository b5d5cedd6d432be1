"""Edge cases of news, risk and report jobs, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
from marketframe.operators.risk import annualized_volatility
from marketframe.session import checkpoint_root


def test_a_zero_close_raises_no_volatility_flag(spark):
    closes = spark.createDataFrame([("A", [1.0] * 6 + [0.0] + [1.0] * 8)], "ticker string, price_history array<double>")
    (row,) = annualized_volatility(closes).collect()
    assert row.high_volatility is False


def test_work_folder_is_the_same_in_every_session(spark):
    first = checkpoint_root(spark)
    spark.sparkContext.setCheckpointDir(first)  # as a later session with the same setting does
    assert checkpoint_root(spark) == first
