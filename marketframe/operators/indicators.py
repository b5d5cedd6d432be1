"""Technical indicators expressed as Spark window functions.

Every frame counts rows (bars), not calendar days. Indicators take a bars
DataFrame (``ticker, date, open, high, low, close, volume``) and add columns.

All indicators share one window specification (ticker partitions in date
order), so they plan a single exchange of the bars. To keep the number of
Window operators small, each indicator is declared as stages: even stages
hold window functions (over bar columns or earlier results), odd stages plain
row expressions. Any set of indicators then runs as at most three Window
operators, however many columns it adds. Expressions are written as Spark
SQL text, so a whole stage is one ``selectExpr`` call.

Values are NULL until their frame holds enough bars; ``_r``, the bar's
1-based position in its ticker's history, carries that warm-up rule.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window

from marketframe.functions.exprs import EPS, sql_fdiv

W = "PARTITION BY ticker ORDER BY date"


def by_ticker():
    """Each ticker's bars in date order."""
    return Window.partitionBy("ticker").orderBy("date")


def over_last(n: int) -> str:
    """The window clause of the last ``n`` rows up to the current one."""
    return f"OVER ({W} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


RUNNING = f"OVER ({W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
WHOLE = f"OVER ({W} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
ORDERED = f"OVER ({W})"

# Base window columns every indicator may use.
BASE = {
    "_r": f"row_number() {ORDERED}",
    "_n": f"count(1) {WHOLE}",
}

# An indicator is a list of stages; each maps a column name to its SQL
# expression over columns of earlier stages.
Stages = list[dict[str, str]]


def _when_ready(n: int, expr: str, op: str = ">=") -> str:
    return f"CASE WHEN _r {op} {n} THEN {expr} END"


def _candle() -> Stages:
    return [{}, {
        "high_low_range": f"{sql_fdiv('high - low', 'close')} * 100",
        "close_to_high_ratio": sql_fdiv("close", "high"),
    }]


def _all_equal(n: int) -> str:
    """Whether the last ``n`` closes are equal; their computed mean may then miss them by a rounding error."""
    return f"max(close) {over_last(n)} = min(close) {over_last(n)}"


def _sma() -> Stages:
    return [{
        "_m20": f"avg(close) {over_last(20)}",
        "_m50": f"avg(close) {over_last(50)}",
        "_same50": _all_equal(50),
    }, {
        "sma_20": _when_ready(20, sql_fdiv("_m20", "close")),
        "sma_50": _when_ready(50, sql_fdiv("_m50", "close")),
        "sma_cross": "CAST(CASE WHEN _r >= 50 AND _m20 > _m50 AND NOT _same50 THEN 1 ELSE 0 END AS INT)",
    }]


def _bollinger(n: int = 20, k: float = 2.0) -> Stages:
    up, lo = f"(_bm + {k} * _bsd)", f"(_bm - {k} * _bsd)"
    return [{
        "_bm": f"avg(close) {over_last(n)}",
        "_bsd": f"stddev_pop(close) {over_last(n)}",
        "_bsame": _all_equal(n),
    }, {
        "bb_lower": _when_ready(n, sql_fdiv(lo, "close")),
        "bb_middle": _when_ready(n, sql_fdiv("_bm", "close")),
        "bb_upper": _when_ready(n, sql_fdiv(up, "close")),
        "bb_width": _when_ready(n, f"{sql_fdiv(up, 'close')} - {sql_fdiv(lo, 'close')}"),
        "price_above_bb": f"CAST(CASE WHEN _bsame THEN 0 WHEN _r >= {n} AND close > {up} THEN 1 "
                          f"WHEN _r >= {n} AND close < {lo} THEN -1 ELSE 0 END AS INT)",
    }]


def _momentum(periods=(5, 10, 20)) -> Stages:
    first = {f"_c_lag{n}": f"lag(close, {n}) {ORDERED}" for n in periods}
    second = {
        f"price_momentum_{n}d": _when_ready(n, f"({sql_fdiv('close', f'_c_lag{n}')} - 1) * 100", ">")
        for n in periods
    }
    return [first, second]


def _volume_momentum(n: int = 5) -> Stages:
    return [
        {f"_v_lag{n}": f"lag(volume, {n}) {ORDERED}"},
        {f"volume_momentum_{n}d": _when_ready(n, f"({sql_fdiv('volume', f'_v_lag{n}')} - 1) * 100", ">")},
    ]


def _volatility(short: int = 20, long: int = 60) -> Stages:
    return [
        {"_c_lag1": f"lag(close, 1) {ORDERED}"},
        {"_ret": _when_ready(2, f"{sql_fdiv('close', '_c_lag1')} - 1")},
        {
            "_vol_s": f"stddev_samp(_ret) {over_last(short)}",
            "_vol_l": f"stddev_samp(_ret) {over_last(long)}",
        },
        {
            "volatility_20d": _when_ready(short + 1, "_vol_s * 100"),
            "volatility_ratio": _when_ready(long + 1, sql_fdiv("_vol_s * 100", f"_vol_l * 100 + {EPS}")),
        },
    ]


def _volume_ratio(n: int = 20) -> Stages:
    return [
        {"_vm20": f"avg(volume) {over_last(n)}"},
        {f"volume_ratio_{n}d": _when_ready(n, sql_fdiv("volume", f"_vm20 + {EPS}"))},
    ]


def _stochastic(n: int = 14, smooth_k: int = 3, smooth_d: int = 3) -> Stages:
    return [
        {"_lo14": f"min(low) {over_last(n)}", "_hi14": f"max(high) {over_last(n)}"},
        {"_raw": f"CASE WHEN _r >= {n} AND _hi14 <> _lo14 THEN {sql_fdiv('(close - _lo14) * 100', '_hi14 - _lo14')} END"},
        {"_k_n": f"count(_raw) {over_last(smooth_k)}", "_k_m": f"avg(_raw) {over_last(smooth_k)}"},
        {"stochastic_k": f"CASE WHEN _k_n = {smooth_k} THEN _k_m END"},
        {"_d_n": f"count(stochastic_k) {over_last(smooth_d)}", "_d_m": f"avg(stochastic_k) {over_last(smooth_d)}"},
        {"stochastic_d": f"CASE WHEN _d_n = {smooth_d} THEN _d_m END"},
    ]


def _vwap(n: int = 20) -> Stages:
    return [
        {"_tpv20": f"sum((high + low + close) / 3 * volume) {over_last(n)}", "_v20": f"sum(volume) {over_last(n)}"},
        {"_vwap": sql_fdiv("_tpv20", f"_v20 + {EPS}")},
        {},
        {"vwap_distance": _when_ready(n, f"{sql_fdiv('close - _vwap', f'_vwap + {EPS}')} * 100")},
    ]


def _obv(n: int = 20) -> Stages:
    # The running sum stays in integers, so it is exact at any length.
    return [
        {"_c_lag1": f"lag(close, 1) {ORDERED}"},
        {"_obv_step": "CASE WHEN _r = 1 THEN volume ELSE CAST(signum(close - _c_lag1) AS BIGINT) * volume END"},
        {"_obv": f"sum(_obv_step) {RUNNING}"},
        {},
        {"_obv_m": f"avg(_obv) {over_last(n)}"},
        {"obv_ratio": _when_ready(n, sql_fdiv("_obv", f"abs(_obv_m) + {EPS}"))},
    ]


def _label(horizon: int = 14, dead_zone_pct: float = 3.0) -> Stages:
    return [
        {"_c_lead": f"lead(close, {horizon}) {ORDERED}"},
        {"_fwd": f"CASE WHEN _c_lead IS NOT NULL THEN {sql_fdiv('_c_lead - close', 'close')} * 100 END"},
        {},
        {"label": f"CAST(CASE WHEN _fwd > {dead_zone_pct} THEN 1 WHEN _fwd < -{dead_zone_pct} THEN 0 END AS INT)"},
    ]


INDICATORS: dict[str, Callable[[], Stages]] = {
    "candle_shape": _candle,
    "sma_features": _sma,
    "bollinger_bands": _bollinger,
    "price_momentum": _momentum,
    "volume_momentum": _volume_momentum,
    "volatility": _volatility,
    "volume_ratio": _volume_ratio,
    "stochastic": _stochastic,
    "vwap_distance": _vwap,
    "obv_ratio": _obv,
}


def apply_stages(df: DataFrame, stage_lists: list[Stages], keep_temps: bool = False) -> DataFrame:
    """Merge the stages of several indicators and apply them level by level."""
    depth = max([len(s) for s in stage_lists] + [1])
    merged: list[dict[str, str]] = [dict() for _ in range(depth)]
    for stages in stage_lists:
        for i, st in enumerate(stages):
            merged[i].update(st)
    have = set(df.columns)
    merged[0] = {**{k: e for k, e in BASE.items() if k not in have}, **merged[0]}
    for st in merged:
        todo = [f"{e} AS `{k}`" for k, e in st.items() if k not in have]
        if todo:
            df = df.selectExpr("*", *todo)
            have.update(st)
    if not keep_temps:
        temps = [k for k in dict.fromkeys(k for st in merged for k in st) if k.startswith("_") and k not in BASE]
        if temps:
            df = df.drop(*temps)
    return df


def with_indicators(df: DataFrame, names=None, label: bool = False,
                    horizon: int = 14, dead_zone_pct: float = 3.0) -> DataFrame:
    """Add the named indicators (all by default) and optionally the forward label."""
    names = list(INDICATORS) if names is None else list(names)
    stages = [INDICATORS[n]() for n in names]
    if label:
        stages.append(_label(horizon, dead_zone_pct))
    return apply_stages(df, stages)


def with_position(df: DataFrame) -> DataFrame:
    """Add ``_r`` (1-based position in date order) and ``_n`` (the ticker's bar count)."""
    return apply_stages(df, [])


def candle_shape(df: DataFrame) -> DataFrame:
    """Bar range as a percentage of close, and close over high."""
    return with_indicators(df, ["candle_shape"])


def sma_features(df: DataFrame) -> DataFrame:
    """20- and 50-bar mean close over close, and the fast-above-slow state."""
    return with_indicators(df, ["sma_features"])


def bollinger_bands(df: DataFrame) -> DataFrame:
    """Bands of mean +/- 2 population deviations over close, and the close's side."""
    return with_indicators(df, ["bollinger_bands"])


def price_momentum(df: DataFrame, periods=(5, 10, 20)) -> DataFrame:
    """Percentage change of close over the last n bars."""
    return apply_stages(df, [_momentum(periods)])


def volume_momentum(df: DataFrame) -> DataFrame:
    """Percentage change of volume over 5 bars; a zero base gives Infinity."""
    return with_indicators(df, ["volume_momentum"])


def volatility(df: DataFrame) -> DataFrame:
    """Sample deviation of daily returns (x100) and its 20/60 ratio."""
    return with_indicators(df, ["volatility"])


def volume_ratio(df: DataFrame) -> DataFrame:
    """Volume over its 20-bar mean."""
    return with_indicators(df, ["volume_ratio"])


def stochastic(df: DataFrame) -> DataFrame:
    """Smoothed stochastic oscillator %K and %D (14, 3, 3)."""
    return with_indicators(df, ["stochastic"])


def vwap_distance(df: DataFrame) -> DataFrame:
    """Percentage distance of close from the rolling 20-bar volume-weighted price."""
    return with_indicators(df, ["vwap_distance"])


def obv_ratio(df: DataFrame) -> DataFrame:
    """On-balance volume over the magnitude of its 20-bar mean."""
    return with_indicators(df, ["obv_ratio"])


def forward_label(df: DataFrame, horizon: int = 14, dead_zone_pct: float = 3.0) -> DataFrame:
    """UP (1) or DOWN (0) by the forward return; NULL inside the dead zone and
    for each ticker's last ``horizon`` bars."""
    return apply_stages(df, [_label(horizon, dead_zone_pct)])


def all_window_indicators(df: DataFrame, label: bool = False) -> DataFrame:
    return with_indicators(df, label=label)
