_panel_bars AS (
  SELECT * FROM (WITH {{clean_bars}} SELECT * FROM bars)
  QUALIFY count(*) OVER (PARTITION BY ticker) >= 60
),
_labels AS (
WITH {{clean_bars}},
w AS (
  SELECT ticker, date, close, lead(close, 14) OVER (PARTITION BY ticker ORDER BY date) AS ahead FROM bars
), f AS (
  SELECT ticker, date,
         CASE WHEN ahead IS NULL THEN NULL
              WHEN close <> 0 THEN (ahead - close) / close * 100
              WHEN ahead - close > 0 THEN 'inf'::DOUBLE WHEN ahead - close < 0 THEN '-inf'::DOUBLE END AS fwd
  FROM w
)
SELECT ticker, date, CAST(CASE WHEN fwd > 3 THEN 1 ELSE 0 END AS INTEGER) AS label FROM f WHERE fwd > 3 OR fwd < -3
),
panel_rows AS (
  SELECT b.ticker, b.date, b.open, b.high, b.low, b.close, b.volume,
         part_rsi.rsi_14,
         part_rsi.rsi_21,
         part_macd.macd,
         part_macd.macd_signal,
         part_macd.macd_hist,
         part_bollinger_bands.bb_lower,
         part_bollinger_bands.bb_middle,
         part_bollinger_bands.bb_upper,
         part_bollinger_bands.bb_width,
         part_sma_features.sma_20,
         part_sma_features.sma_50,
         part_ema_ratio.ema_12,
         part_ema_ratio.ema_26,
         part_sma_features.sma_cross,
         part_bollinger_bands.price_above_bb,
         part_price_momentum.price_momentum_5d,
         part_price_momentum.price_momentum_10d,
         part_price_momentum.price_momentum_20d,
         part_volume_momentum.volume_momentum_5d,
         part_volatility.volatility_20d,
         part_volatility.volatility_ratio,
         part_candle_shape.high_low_range,
         part_candle_shape.close_to_high_ratio,
         part_volume_ratio.volume_ratio_20d,
         part_atr.atr_14,
         part_adx.adx,
         part_stochastic.stochastic_k,
         part_stochastic.stochastic_d,
         part_vwap_distance.vwap_distance,
         part_obv_ratio.obv_ratio,
         part_attach_regime.market_return,
         part_attach_regime.sector_return,
         part_attach_regime.vix_level,
         part_attach_regime.relative_strength,
         part_label.label
  FROM _panel_bars b
  LEFT JOIN (
WITH {{clean_bars}}
SELECT ticker, date,
       CASE WHEN close <> 0 THEN (high - low) / close * 100
            WHEN high - low > 0 THEN 'inf'::DOUBLE WHEN high - low < 0 THEN '-inf'::DOUBLE END AS high_low_range,
       CASE WHEN high <> 0 THEN close / high
            WHEN close > 0 THEN 'inf'::DOUBLE WHEN close < 0 THEN '-inf'::DOUBLE END AS close_to_high_ratio
FROM bars
  ) part_candle_shape ON part_candle_shape.ticker = b.ticker AND part_candle_shape.date = b.date
  LEFT JOIN (
WITH {{clean_bars}},
w AS (
  SELECT ticker, date, close,
         row_number() OVER (PARTITION BY ticker ORDER BY date) AS r,
         avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS m20,
         avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS m50,
         max(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
           = min(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS same
  FROM bars
)
SELECT ticker, date,
       CASE WHEN r >= 20 THEN CASE WHEN close <> 0 THEN m20 / close WHEN m20 > 0 THEN 'inf'::DOUBLE WHEN m20 < 0 THEN '-inf'::DOUBLE END END AS sma_20,
       CASE WHEN r >= 50 THEN CASE WHEN close <> 0 THEN m50 / close WHEN m50 > 0 THEN 'inf'::DOUBLE WHEN m50 < 0 THEN '-inf'::DOUBLE END END AS sma_50,
       CAST(CASE WHEN r >= 50 AND m20 > m50 AND NOT same THEN 1 ELSE 0 END AS INTEGER) AS sma_cross
FROM w
  ) part_sma_features ON part_sma_features.ticker = b.ticker AND part_sma_features.date = b.date
  LEFT JOIN (
WITH {{clean_bars}},
w AS (
  SELECT ticker, date, close,
         row_number() OVER (PARTITION BY ticker ORDER BY date) AS r,
         avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS m,
         stddev_pop(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sd,
         max(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
           = min(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS same
  FROM bars
)
SELECT ticker, date,
       CASE WHEN r >= 20 THEN (m - 2 * sd) / close END AS bb_lower,
       CASE WHEN r >= 20 THEN m / close END AS bb_middle,
       CASE WHEN r >= 20 THEN (m + 2 * sd) / close END AS bb_upper,
       CASE WHEN r >= 20 THEN (m + 2 * sd) / close - (m - 2 * sd) / close END AS bb_width,
       CAST(CASE WHEN same THEN 0 WHEN r >= 20 AND close > m + 2 * sd THEN 1 WHEN r >= 20 AND close < m - 2 * sd THEN -1 ELSE 0 END AS INTEGER) AS price_above_bb
FROM w
  ) part_bollinger_bands ON part_bollinger_bands.ticker = b.ticker AND part_bollinger_bands.date = b.date
  LEFT JOIN (
WITH {{clean_bars}},
w AS (
  SELECT ticker, date, close,
         row_number() OVER (PARTITION BY ticker ORDER BY date) AS r,
         lag(close, 5) OVER (PARTITION BY ticker ORDER BY date) AS c5,
         lag(close, 10) OVER (PARTITION BY ticker ORDER BY date) AS c10,
         lag(close, 20) OVER (PARTITION BY ticker ORDER BY date) AS c20
  FROM bars
)
SELECT ticker, date,
       CASE WHEN r > 5 THEN (close / c5 - 1) * 100 END AS price_momentum_5d,
       CASE WHEN r > 10 THEN (close / c10 - 1) * 100 END AS price_momentum_10d,
       CASE WHEN r > 20 THEN (close / c20 - 1) * 100 END AS price_momentum_20d
FROM w
  ) part_price_momentum ON part_price_momentum.ticker = b.ticker AND part_price_momentum.date = b.date
  LEFT JOIN (
WITH {{clean_bars}},
w AS (
  SELECT ticker, date, CAST(volume AS DOUBLE) AS v,
         row_number() OVER (PARTITION BY ticker ORDER BY date) AS r,
         CAST(lag(volume, 5) OVER (PARTITION BY ticker ORDER BY date) AS DOUBLE) AS v5
  FROM bars
)
SELECT ticker, date,
       CASE WHEN r > 5 THEN
         CASE WHEN v5 <> 0 THEN (v / v5 - 1) * 100 WHEN v > 0 THEN 'inf'::DOUBLE WHEN v < 0 THEN '-inf'::DOUBLE END
       END AS volume_momentum_5d
FROM w
  ) part_volume_momentum ON part_volume_momentum.ticker = b.ticker AND part_volume_momentum.date = b.date
  LEFT JOIN (
WITH {{clean_bars}},
a AS (
  SELECT ticker, date, close,
         row_number() OVER (PARTITION BY ticker ORDER BY date) AS r,
         close / lag(close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS ret
  FROM bars
), w AS (
  SELECT ticker, date, r,
         100 * stddev_samp(ret) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS v20,
         100 * stddev_samp(ret) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS v60
  FROM a
)
SELECT ticker, date,
       CASE WHEN r >= 21 THEN v20 END AS volatility_20d,
       CASE WHEN r >= 61 THEN v20 / (v60 + 1e-9) END AS volatility_ratio
FROM w
  ) part_volatility ON part_volatility.ticker = b.ticker AND part_volatility.date = b.date
  LEFT JOIN (
WITH {{clean_bars}},
w AS (
  SELECT ticker, date, volume,
         row_number() OVER (PARTITION BY ticker ORDER BY date) AS r,
         avg(volume) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS m
  FROM bars
)
SELECT ticker, date, CASE WHEN r >= 20 THEN volume / (m + 1e-9) END AS volume_ratio_20d FROM w
  ) part_volume_ratio ON part_volume_ratio.ticker = b.ticker AND part_volume_ratio.date = b.date
  LEFT JOIN (
WITH {{clean_bars}},
a AS (
  SELECT ticker, date, close,
         row_number() OVER (PARTITION BY ticker ORDER BY date) AS r,
         min(low) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS lo,
         max(high) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS hi
  FROM bars
), b AS (
  SELECT *, CASE WHEN r >= 14 AND hi <> lo THEN 100 * (close - lo) / (hi - lo) END AS raw FROM a
), k AS (
  SELECT *,
         CASE WHEN count(raw) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3
              THEN avg(raw) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS stochastic_k
  FROM b
)
SELECT ticker, date, stochastic_k,
       CASE WHEN count(stochastic_k) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3
            THEN avg(stochastic_k) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS stochastic_d
FROM k
  ) part_stochastic ON part_stochastic.ticker = b.ticker AND part_stochastic.date = b.date
  LEFT JOIN (
WITH {{clean_bars}},
w AS (
  SELECT ticker, date, close,
         row_number() OVER (PARTITION BY ticker ORDER BY date) AS r,
         sum((high + low + close) / 3 * volume) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
           / (sum(volume) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) + 1e-9) AS vwap
  FROM bars
)
SELECT ticker, date, CASE WHEN r >= 20 THEN (close - vwap) / (vwap + 1e-9) * 100 END AS vwap_distance FROM w
  ) part_vwap_distance ON part_vwap_distance.ticker = b.ticker AND part_vwap_distance.date = b.date
  LEFT JOIN (
WITH {{clean_bars}},
a AS (
  SELECT ticker, date, close, volume,
         row_number() OVER (PARTITION BY ticker ORDER BY date) AS r,
         lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev
  FROM bars
), b AS (
  SELECT ticker, date, r,
         sum(CASE WHEN r = 1 THEN volume ELSE sign(close - prev) * volume END)
           OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS obv
  FROM a
)
SELECT ticker, date,
       CASE WHEN r >= 20 THEN obv / (abs(avg(obv) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)) + 1e-9) END AS obv_ratio
FROM b
  ) part_obv_ratio ON part_obv_ratio.ticker = b.ticker AND part_obv_ratio.date = b.date
  LEFT JOIN (
WITH RECURSIVE {{ranked_bars}},
e AS (
  SELECT ticker, r, date, close, close AS e12, close AS e26 FROM rb WHERE r = 1
  UNION ALL
  SELECT rb.ticker, rb.r, rb.date, rb.close,
         (1 - 2.0 / 13) * e.e12 + 2.0 / 13 * rb.close,
         (1 - 2.0 / 27) * e.e26 + 2.0 / 27 * rb.close
  FROM e JOIN rb ON rb.ticker = e.ticker AND rb.r = e.r + 1
)
SELECT ticker, date, e12 / close AS ema_12, e26 / close AS ema_26 FROM e
  ) part_ema_ratio ON part_ema_ratio.ticker = b.ticker AND part_ema_ratio.date = b.date
  LEFT JOIN (
WITH RECURSIVE {{ranked_bars}},
g AS (
  SELECT ticker, r, date, greatest(close - prev_close, 0) AS gain, greatest(prev_close - close, 0) AS loss FROM rb
),
s14 AS (SELECT ticker, avg(gain) AS gg, avg(loss) AS ll FROM g WHERE r BETWEEN 2 AND 15 GROUP BY ticker HAVING count(*) = 14),
s21 AS (SELECT ticker, avg(gain) AS gg, avg(loss) AS ll FROM g WHERE r BETWEEN 2 AND 22 GROUP BY ticker HAVING count(*) = 21),
a14 AS (
  SELECT g.ticker, g.r, s14.gg, s14.ll FROM g JOIN s14 USING (ticker) WHERE g.r = 15
  UNION ALL
  SELECT g.ticker, g.r, (a14.gg * 13 + g.gain) / 14, (a14.ll * 13 + g.loss) / 14
  FROM a14 JOIN g ON g.ticker = a14.ticker AND g.r = a14.r + 1
),
a21 AS (
  SELECT g.ticker, g.r, s21.gg, s21.ll FROM g JOIN s21 USING (ticker) WHERE g.r = 22
  UNION ALL
  SELECT g.ticker, g.r, (a21.gg * 20 + g.gain) / 21, (a21.ll * 20 + g.loss) / 21
  FROM a21 JOIN g ON g.ticker = a21.ticker AND g.r = a21.r + 1
)
SELECT rb.ticker, rb.date,
       CASE WHEN a14.gg + a14.ll <> 0 THEN 100 * a14.gg / (a14.gg + a14.ll) END AS rsi_14,
       CASE WHEN a21.gg + a21.ll <> 0 THEN 100 * a21.gg / (a21.gg + a21.ll) END AS rsi_21
FROM rb LEFT JOIN a14 ON rb.ticker = a14.ticker AND rb.r = a14.r
        LEFT JOIN a21 ON rb.ticker = a21.ticker AND rb.r = a21.r
  ) part_rsi ON part_rsi.ticker = b.ticker AND part_rsi.date = b.date
  LEFT JOIN (
WITH RECURSIVE {{ranked_bars}},
s12 AS (SELECT ticker, avg(close) AS e FROM rb WHERE r <= 12 GROUP BY ticker HAVING count(*) = 12),
s26 AS (SELECT ticker, avg(close) AS e FROM rb WHERE r <= 26 GROUP BY ticker HAVING count(*) = 26),
e12 AS (
  SELECT rb.ticker, rb.r, s12.e FROM rb JOIN s12 USING (ticker) WHERE rb.r = 12
  UNION ALL
  SELECT rb.ticker, rb.r, (1 - 2.0 / 13) * e12.e + 2.0 / 13 * rb.close
  FROM e12 JOIN rb ON rb.ticker = e12.ticker AND rb.r = e12.r + 1
),
e26 AS (
  SELECT rb.ticker, rb.r, s26.e FROM rb JOIN s26 USING (ticker) WHERE rb.r = 26
  UNION ALL
  SELECT rb.ticker, rb.r, (1 - 2.0 / 27) * e26.e + 2.0 / 27 * rb.close
  FROM e26 JOIN rb ON rb.ticker = e26.ticker AND rb.r = e26.r + 1
),
m AS (SELECT e26.ticker, e26.r, e12.e - e26.e AS macd FROM e26 JOIN e12 ON e12.ticker = e26.ticker AND e12.r = e26.r),
s9 AS (SELECT ticker, avg(macd) AS e FROM m WHERE r BETWEEN 26 AND 34 GROUP BY ticker HAVING count(*) = 9),
sig AS (
  SELECT m.ticker, m.r, s9.e FROM m JOIN s9 USING (ticker) WHERE m.r = 34
  UNION ALL
  SELECT m.ticker, m.r, (1 - 2.0 / 10) * sig.e + 2.0 / 10 * m.macd
  FROM sig JOIN m ON m.ticker = sig.ticker AND m.r = sig.r + 1
)
SELECT rb.ticker, rb.date, m.macd, sig.e AS macd_signal, m.macd - sig.e AS macd_hist
FROM rb LEFT JOIN m ON rb.ticker = m.ticker AND rb.r = m.r
        LEFT JOIN sig ON rb.ticker = sig.ticker AND rb.r = sig.r
  ) part_macd ON part_macd.ticker = b.ticker AND part_macd.date = b.date
  LEFT JOIN (
WITH RECURSIVE {{ranked_bars}},
t AS (
  SELECT ticker, r, date, close,
         greatest(high - low, abs(high - prev_close), abs(low - prev_close)) AS tr
  FROM rb
),
s AS (SELECT ticker, avg(tr) AS a FROM t WHERE r BETWEEN 2 AND 15 GROUP BY ticker HAVING count(*) = 14),
a AS (
  SELECT t.ticker, t.r, s.a FROM t JOIN s USING (ticker) WHERE t.r = 15
  UNION ALL
  SELECT t.ticker, t.r, (a.a * 13 + t.tr) / 14 FROM a JOIN t ON t.ticker = a.ticker AND t.r = a.r + 1
)
SELECT t.ticker, t.date, a.a / t.close * 100 AS atr_14
FROM t LEFT JOIN a ON t.ticker = a.ticker AND t.r = a.r
  ) part_atr ON part_atr.ticker = b.ticker AND part_atr.date = b.date
  LEFT JOIN (
WITH RECURSIVE {{ranked_bars}},
d AS (
  SELECT ticker, r, date, high - prev_high AS up, prev_low - low AS down FROM rb
),
dm AS (
  SELECT ticker, r, date,
         CASE WHEN up > down AND up > 0 THEN up ELSE 0 END AS pdm,
         CASE WHEN down > up AND down > 0 THEN down ELSE 0 END AS mdm
  FROM d
),
s AS (SELECT ticker, avg(pdm) AS p, avg(mdm) AS m FROM dm WHERE r BETWEEN 2 AND 15 GROUP BY ticker HAVING count(*) = 14),
pm AS (
  SELECT dm.ticker, dm.r, s.p, s.m FROM dm JOIN s USING (ticker) WHERE dm.r = 15
  UNION ALL
  SELECT dm.ticker, dm.r, (pm.p * 13 + dm.pdm) / 14, (pm.m * 13 + dm.mdm) / 14
  FROM pm JOIN dm ON dm.ticker = pm.ticker AND dm.r = pm.r + 1
),
dx AS (SELECT ticker, r, CASE WHEN p + m = 0 THEN 0 ELSE 100 * abs(p - m) / (p + m) END AS dx FROM pm),
s2 AS (SELECT ticker, avg(dx) AS a FROM dx WHERE r BETWEEN 15 AND 28 GROUP BY ticker HAVING count(*) = 14),
a AS (
  SELECT dx.ticker, dx.r, s2.a FROM dx JOIN s2 USING (ticker) WHERE dx.r = 28
  UNION ALL
  SELECT dx.ticker, dx.r, (a.a * 13 + dx.dx) / 14 FROM a JOIN dx ON dx.ticker = a.ticker AND dx.r = a.r + 1
)
SELECT rb.ticker, rb.date, a.a AS adx FROM rb LEFT JOIN a ON rb.ticker = a.ticker AND rb.r = a.r
  ) part_adx ON part_adx.ticker = b.ticker AND part_adx.date = b.date
  LEFT JOIN (
WITH {{clean_bars}},
roles(market, role, symbol) AS (
  VALUES ('india', 'market', '^NSEI'), ('india', 'sector', '^NSEBANK'), ('india', 'volatility', '^INDIAVIX')
), idx AS (
  SELECT DISTINCT ON (i.symbol, i.date) r.market, r.role, i.symbol, i.date,
         CASE WHEN isnan(i.close) THEN NULL ELSE i.close END AS close
  FROM index_bars i JOIN roles r ON i.symbol = r.symbol
), v AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS n,
         (close / lag(close) OVER (PARTITION BY symbol ORDER BY date) - 1) * 100 AS ret
  FROM idx WHERE close IS NOT NULL
), c AS (
  SELECT *, CASE WHEN n >= 21 THEN sum(ret) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS cum
  FROM v
), allrows AS (
  SELECT idx.role, idx.date, idx.close, c.ret, c.cum
  FROM idx LEFT JOIN c ON idx.symbol = c.symbol AND idx.date = c.date
), regime AS (
  SELECT date,
         max(CASE WHEN role = 'market' THEN ret END) AS market_return,
         max(CASE WHEN role = 'sector' THEN ret END) AS sector_return,
         max(CASE WHEN role = 'volatility' THEN close END) AS vix_level,
         max(CASE WHEN role = 'market' THEN cum END) AS market_cum20
  FROM allrows GROUP BY date
), m AS (
  SELECT ticker, date, row_number() OVER (PARTITION BY ticker ORDER BY date) AS r,
         close, lag(close, 20) OVER (PARTITION BY ticker ORDER BY date) AS c20
  FROM bars
)
SELECT m.ticker, m.date, g.market_return, g.sector_return, g.vix_level,
       CASE WHEN m.r > 20 THEN (m.close / m.c20 - 1) * 100 END - g.market_cum20 AS relative_strength
FROM m LEFT JOIN regime g ON m.date = g.date
  ) part_attach_regime ON part_attach_regime.ticker = b.ticker AND part_attach_regime.date = b.date
  LEFT JOIN _labels part_label ON part_label.ticker = b.ticker AND part_label.date = b.date
)
