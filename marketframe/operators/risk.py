"""Today's risk view of every ticker: price snapshot, outliers and flags.

The snapshot reads only the trailing six months of bars and keeps at most
the last 90 bars per ticker, so its arrays are bounded regardless of how much
history the bars table holds. Statistics over those arrays run as JVM
higher-order functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.exprs import sql_fdiv, sql_round_half_even

RECENT = "(PARTITION BY ticker ORDER BY date DESC)"
ALL = "(PARTITION BY ticker)"


def price_snapshot(bars_recent: DataFrame) -> DataFrame:
    """Per ticker: mean of the last 30 volumes, latest volume, 6-month change,
    the last 60 closes and the last 90 volumes (oldest first)."""
    b = bars_recent.selectExpr(
        "ticker", "date", "close", "volume",
        f"row_number() OVER {RECENT} AS _back",
        f"min_by(close, date) OVER {ALL} AS _first_close",
    ).filter("_back <= 90")
    agg = b.groupBy("ticker").agg(
        F.expr("CAST(floor(avg(CASE WHEN _back <= 30 THEN volume END)) AS BIGINT) AS avg_volume_30d"),
        F.expr("CAST(max(CASE WHEN _back = 1 THEN volume END) AS BIGINT) AS latest_volume"),
        F.expr("max(CASE WHEN _back = 1 THEN close END) AS _last_close"),
        F.expr("first(_first_close) AS _first_close"),
        F.expr("sort_array(collect_list(struct(date, close, volume, _back))) AS _pts"),
    )
    change = sql_round_half_even("(_last_close - _first_close) / _first_close * 100", 2)
    return agg.selectExpr(
        "ticker", "avg_volume_30d", "latest_volume",
        f"CASE WHEN _first_close <> 0 THEN {change} END AS price_change_6m",
        "transform(filter(_pts, p -> p._back <= 60), p -> p.close) AS price_history",
        "transform(_pts, p -> p.volume) AS volume_history",
    )


def _mean(arr: str, n: str) -> str:
    return f"(CASE WHEN {n} > 0 THEN aggregate({arr}, CAST(0.0 AS DOUBLE), (acc, x) -> acc + x) / {n} END)"


def _pop_sd(arr: str, n: str, mean: str) -> str:
    total = f"aggregate({arr}, CAST(0.0 AS DOUBLE), (acc, x) -> acc + (x - {mean}) * (x - {mean}))"
    return f"(CASE WHEN {n} > 0 THEN sqrt({total} / {n}) END)"


def price_statistics(snapshot: DataFrame, *keys: str, min_closes: int = 10) -> DataFrame:
    """The measures behind the price checks, for each row of ``snapshot``.

    It has ``price_history``, ``latest_volume`` and ``avg_volume_30d``. Returned
    are ``keys``, ``z`` and ``side`` of the latest close among the recent ones,
    ``_vol`` (the yearly volatility), ``annualized_volatility`` (the same in
    percent, rounded) and ``_ratio`` (latest over average volume). The sum of equal
    closes may miss their mean by a rounding error, so they are told apart by
    their range.
    """
    rets = (f"zip_with(slice(price_history, 2, greatest(size(price_history) - 1, 0)), "
            f"slice(price_history, 1, greatest(size(price_history) - 1, 0)), (cur, prev) -> {sql_fdiv('cur', 'prev')} - 1)")
    s = snapshot.selectExpr(
        *keys, "price_history AS _h", "size(price_history) AS _n", f"{rets} AS _r", "array_max(price_history) = array_min(price_history) AS _flat",
        "CASE WHEN avg_volume_30d > 0 THEN latest_volume / avg_volume_30d END AS _ratio")
    s = s.selectExpr("*", f"{_mean('_h', '_n')} AS _m", "element_at(_h, -1) AS _last", f"{_mean('_r', '(_n - 1)')} AS _rm")
    # A close of zero leaves the deviation undefined (NaN, which Spark takes as the largest number).
    s = s.selectExpr("*", f"{_pop_sd('_h', '_n', '_m')} AS _sd", f"nullif({_pop_sd('_r', '(_n - 1)', '_rm')} * sqrt(252), double('NaN')) AS _v")
    enough = f"_n >= {min_closes}"
    return s.selectExpr(
        *keys, f"CASE WHEN {enough} AND NOT _flat AND _sd <> 0 THEN (_last - _m) / _sd END AS z",
        f"CASE WHEN {enough} THEN CASE WHEN _last > _m AND NOT _flat THEN 'above' ELSE 'below' END END AS side",
        f"CASE WHEN {enough} THEN _v END AS _vol", f"CASE WHEN {enough} THEN {sql_round_half_even('_v * 100', 2)} END AS annualized_volatility", "_ratio")


def _closes(snapshot: DataFrame) -> DataFrame:
    """The recent closes alone, for the checks that need no volumes."""
    return snapshot.selectExpr("ticker", "price_history", "0L AS latest_volume", "0L AS avg_volume_30d")


def price_zscore(snapshot: DataFrame, min_closes: int = 10) -> DataFrame:
    """Z-score of the latest close among the recent closes (population deviation)."""
    return price_statistics(_closes(snapshot), "ticker", min_closes=min_closes).selectExpr("ticker", "z", "side", "coalesce(abs(z) > 2, false) AS is_anomaly")


def annualized_volatility(snapshot: DataFrame, min_closes: int = 10) -> DataFrame:
    """Population deviation of the returns inside the recent closes, annualised."""
    return price_statistics(_closes(snapshot), "ticker", min_closes=min_closes).selectExpr(
        "ticker", "annualized_volatility", "coalesce(_vol > 0.5, false) AS high_volatility", "_vol")


def volume_spike(snapshot: DataFrame) -> DataFrame:
    """Latest volume over the 30-bar average volume."""
    return price_statistics(snapshot, "ticker").selectExpr(
        "ticker", f"{sql_round_half_even('_ratio', 2)} AS volume_ratio", "coalesce(_ratio > 2, false) AS is_spike", "_ratio")


# The seven checks in report order: flag code, condition and reported value.
RISK_CHECKS = [
    ("price_zscore", "abs(z) > 2", "abs(z)"),
    ("volatility", "_vol > 0.5", "annualized_volatility"),
    ("volume_spike", "_ratio > 2", "_ratio"),
    ("high_pe", "pe_ratio > 50", "pe_ratio"),
    ("negative_pe", "pe_ratio < 0", "pe_ratio"),
    ("high_debt", "debt_to_equity > 2", "debt_to_equity"),
    ("below_52w_high", "high_52w > 0 AND _pct_high < -30", "_pct_high"),
]


def _flags(checks: list[tuple[str, str, str]]) -> str:
    """SQL for the array of the flags whose condition holds."""
    items = ", ".join(
        f"CASE WHEN {cond} THEN named_struct('code', '{code}', 'value', CAST({value} AS DOUBLE)) END" for code, cond, value in checks)
    return f"filter(array({items}), x -> x IS NOT NULL)"


def price_alerts(bars: DataFrame, months: int = 6) -> DataFrame:
    """``ticker``, ``date`` and ``flags`` of every bar: the price checks as they stood on its date.

    Each looks back over the bars of the last ``months`` months, and at 60 of
    them at most, so the history carried beside a bar is bounded.
    """
    back = "over (partition by ticker order by date rows between 59 preceding and current row)"
    seen = bars.selectExpr("ticker", "date", "volume AS latest_volume", f"collect_list(struct(date, close, volume)) {back} AS _all")
    seen = seen.selectExpr("ticker", "date", "latest_volume", f"filter(_all, b -> b.date > add_months(date, {-months})) AS _b")
    histories = seen.selectExpr(
        "ticker", "date", "latest_volume", "transform(_b, b -> b.close) AS price_history",
        "transform(slice(_b, greatest(size(_b) - 29, 1), 30), b -> b.volume) AS _volumes")
    mean = "CAST(floor(aggregate(_volumes, 0L, (a, x) -> a + x) / size(_volumes)) AS BIGINT) AS avg_volume_30d"
    return price_statistics(histories.selectExpr("*", mean), "ticker", "date").selectExpr("ticker", "date", f"{_flags(RISK_CHECKS[:3])} AS flags")


def risk_flags(tickers: DataFrame, snapshot: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Seven ordered checks per ticker and a risk level from their count.

    ``tickers`` lists the tickers to report; ``fundamentals`` holds one
    (latest) row per ticker. Missing inputs raise no flag.
    """
    prices = price_statistics(snapshot, "ticker")
    f = fundamentals.select("ticker", "status", "pe_ratio", "debt_to_equity", "current_price", "high_52w")
    j = tickers.select("ticker").join(prices, "ticker", "left").join(f, "ticker", "left")
    j = j.selectExpr("*", "CASE WHEN high_52w > 0 THEN (current_price - high_52w) / high_52w * 100 END AS _pct_high")
    j = j.selectExpr("ticker", "status", f"{_flags(RISK_CHECKS)} AS flags")
    return j.selectExpr(
        "ticker", "flags", "CAST(size(flags) AS INT) AS flag_count",
        "CASE WHEN size(flags) >= 3 THEN 'HIGH' WHEN size(flags) >= 1 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level",
        "coalesce(status, 'missing') AS status",
    )
