"""Indicators whose value depends on its own previous value.

Exponential and Wilder averages (EMA, RSI, MACD, ATR, ADX) are recurrences,
which no window frame expresses. They run in one grouped Arrow pass per
ticker: the bars are already hash-partitioned by ticker for the window
indicators, so ``applyInArrow`` adds no exchange when it follows them. Only
the prices are unpacked; the other columns pass through untouched. A
ticker's group holds at most one row per trading day, so its size is bounded
by the calendar, not by the data volume.

A ticker whose computation fails gets NULL values and an ``_error`` message
instead of stopping the job.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marketframe.functions.exprs import sql_fdiv

# Raw recurrence outputs; ratios to close are taken afterwards on the JVM.
RECURRENCE_FIELDS = {
    "ema": ["_ema_12", "_ema_26"],
    "rsi": ["rsi_14", "rsi_21"],
    "macd": ["macd", "macd_signal", "macd_hist"],
    "atr": ["_atr"],
    "adx": ["adx"],
}


def seeded_ema(x: np.ndarray, alpha: float, n: int, start: int) -> np.ndarray:
    """``a = (1 - alpha) * a_prev + alpha * x``, seeded with the mean of n inputs.

    The inputs start at 0-based index ``start``; the first value sits at index
    ``start + n - 1``. Wilder's average is ``alpha = 1 / n``.
    """
    out = np.full(len(x), np.nan)
    end = start + n
    if len(x) < end:
        return out
    vals = np.empty(len(x) - end + 1)
    vals[0] = x[start:end].mean()
    vals[1:] = x[end:]
    out[end - 1:] = pd.Series(vals).ewm(alpha=alpha, adjust=False).mean().to_numpy()
    return out


def plain_ema(x: np.ndarray, span: int) -> np.ndarray:
    """EMA seeded with the first value: ``e_1 = x_1``."""
    if len(x) == 0:
        return np.array([], dtype=float)
    return pd.Series(x).ewm(alpha=2.0 / (span + 1), adjust=False).mean().to_numpy()


def _rsi(close: np.ndarray, n: int) -> np.ndarray:
    d = np.diff(close, prepend=np.nan)
    gain = np.where(d > 0, d, 0.0)
    loss = np.where(d < 0, -d, 0.0)
    g = seeded_ema(gain, 1.0 / n, n, 1)
    loss_avg = seeded_ema(loss, 1.0 / n, n, 1)
    tot = g + loss_avg
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.where(tot == 0, np.nan, 100.0 * g / tot)


def _macd(close: np.ndarray, fast: int, slow: int, signal: int):
    e_fast = seeded_ema(close, 2.0 / (fast + 1), fast, 0)
    e_slow = seeded_ema(close, 2.0 / (slow + 1), slow, 0)
    line = e_fast - e_slow
    sig = seeded_ema(line, 2.0 / (signal + 1), signal, slow - 1)
    return line, sig, line - sig


def _true_range(high, low, close):
    prev = np.concatenate([[np.nan], close[:-1]])
    tr = np.maximum(high - low, np.maximum(np.abs(high - prev), np.abs(low - prev)))
    tr[:1] = np.nan
    return tr


def _adx(high, low, n: int):
    up = np.diff(high, prepend=np.nan)
    down = -np.diff(low, prepend=np.nan)
    pdm = np.where((up > down) & (up > 0), up, 0.0)
    mdm = np.where((down > up) & (down > 0), down, 0.0)
    p = seeded_ema(pdm, 1.0 / n, n, 1)
    m = seeded_ema(mdm, 1.0 / n, n, 1)
    tot = p + m
    with np.errstate(invalid="ignore", divide="ignore"):
        dx = np.where(tot == 0, 0.0, 100.0 * np.abs(p - m) / tot)
    dx[np.isnan(p)] = np.nan
    return seeded_ema(dx, 1.0 / n, n, n)


def _compute(bars: pa.Table, which: tuple[str, ...]) -> dict[str, np.ndarray]:
    close = bars["close"].to_numpy()
    out: dict[str, np.ndarray] = {}
    if "ema" in which:
        out["_ema_12"] = plain_ema(close, 12)
        out["_ema_26"] = plain_ema(close, 26)
    if "rsi" in which:
        out["rsi_14"] = _rsi(close, 14)
        out["rsi_21"] = _rsi(close, 21)
    if "macd" in which:
        out["macd"], out["macd_signal"], out["macd_hist"] = _macd(close, 12, 26, 9)
    if "atr" in which or "adx" in which:
        high = bars["high"].to_numpy()
        low = bars["low"].to_numpy()
        if "atr" in which:
            out["_atr"] = seeded_ema(_true_range(high, low, close), 1.0 / 14, 14, 1)
        if "adx" in which:
            out["adx"] = _adx(high, low, 14)
    return out


def _kernel(which: tuple[str, ...], fields: list[str]):
    def run(bars: pa.Table) -> pa.Table:
        bars = bars.sort_by("date")
        error = None
        try:
            vals = _compute(bars, which)
        except Exception as exc:  # one bad ticker must not stop the panel
            vals = {}
            error = f"{type(exc).__name__}: {exc}"[:500]
        for f in fields:
            bars = bars.append_column(f, pa.array(vals.get(f, np.full(len(bars), np.nan)), pa.float64()))
        return bars.append_column("_error", pa.array([error] * len(bars), pa.string()))

    return run


def add_recurrences(df: DataFrame, which=("ema", "rsi", "macd", "atr", "adx")) -> DataFrame:
    """Add the requested recurrence indicators, one grouped pass per ticker.

    NaN becomes NULL in every column; ``ema_12``, ``ema_26`` and ``atr_14`` are
    reported relative to close.
    """
    which = tuple(which)
    fields = [f for k in which for f in RECURRENCE_FIELDS[k]]
    schema = T.StructType(
        list(df.schema.fields)
        + [T.StructField(f, T.DoubleType()) for f in fields]
        + [T.StructField("_error", T.StringType())]
    )
    out = df.groupBy("ticker").applyInArrow(_kernel(which, fields), schema)

    def clean(f: str) -> str:
        return f"CASE WHEN isnan({f}) THEN CAST(NULL AS DOUBLE) ELSE {f} END"

    exprs = [f"{clean(f.name)} AS `{f.name}`" if f.dataType == T.DoubleType() else f"`{f.name}`" for f in df.schema] + ["_error"]
    for f in fields:
        if f in ("_ema_12", "_ema_26"):
            exprs.append(f"{sql_fdiv(clean(f), 'close')} AS {f[1:]}")
        elif f == "_atr":
            exprs.append(f"{sql_fdiv(clean(f), 'close')} * 100 AS atr_14")
        else:
            exprs.append(f"{clean(f)} AS {f}")
    return out.selectExpr(*exprs)
