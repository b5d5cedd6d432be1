WITH RECURSIVE {{panel_rows}},
lab AS (SELECT * FROM panel_rows WHERE label IS NOT NULL),
m AS (
  SELECT 'rsi_14' AS "column", count_if(rsi_14 IS NULL OR isnan(rsi_14)) AS missing, count(*) AS n FROM lab
  UNION ALL SELECT 'rsi_21' AS "column", count_if(rsi_21 IS NULL OR isnan(rsi_21)) AS missing, count(*) AS n FROM lab
  UNION ALL SELECT 'macd' AS "column", count_if(macd IS NULL OR isnan(macd)) AS missing, count(*) AS n FROM lab
  UNION ALL SELECT 'macd_signal' AS "column", count_if(macd_signal IS NULL OR isnan(macd_signal)) AS missing, count(*) AS n FROM lab
  UNION ALL SELECT 'macd_hist' AS "column", count_if(macd_hist IS NULL OR isnan(macd_hist)) AS missing, count(*) AS n FROM lab
  UNION ALL SELECT 'bb_lower' AS "column", count_if(bb_lower IS NULL OR isnan(bb_lower)) AS missing, count(*) AS n FROM lab
  UNION ALL SELECT 'bb_middle' AS "column", count_if(bb_middle IS NULL OR isnan(bb_middle)) AS missing, count(*) AS n FROM lab
  UNION ALL SELECT 'bb_upper' AS "column", count_if(bb_upper IS NULL OR isnan(bb_upper)) AS missing, count(*) AS n FROM lab
  UNION ALL SELECT 'bb_width' AS "column", count_if(bb_width IS NULL OR isnan(bb_width)) AS missing, count(*) AS n FROM lab
  UNION ALL SELECT 'sma_20' AS "column", count_if(sma_20 IS NULL OR isnan(sma_20)) AS missing, count(*) AS n FROM lab
  UNION ALL SELECT 'sma_50' AS "column", count_if(sma_50 IS NULL OR isnan(sma_50)) AS missing, count(*) AS n FROM lab
  UNION ALL SELECT 'ema_12' AS "column", count_if(ema_12 IS NULL OR isnan(ema_12)) AS missing, count(*) AS n FROM lab
  UNION ALL SELECT 'ema_26' AS "column", count_if(ema_26 IS NULL OR isnan(ema_26)) AS missing, count(*) AS n FROM lab
  UNION ALL SELECT 'sma_cross' AS "column", count_if(sma_cross IS NULL) AS missing, count(*) AS n FROM lab
  UNION ALL SELECT 'price_above_bb' AS "column", count_if(price_above_bb IS NULL) AS missing, count(*) AS n FROM lab
  UNION ALL SELECT 'price_momentum_5d' AS "column", count_if(price_momentum_5d IS NULL OR isnan(price_momentum_5d)) AS missing, count(*) AS n FROM lab
  UNION ALL SELECT 'price_momentum_10d' AS "column", count_if(price_momentum_10d IS NULL OR isnan(price_momentum_10d)) AS missing, count(*) AS n FROM lab
  UNION ALL SELECT 'price_momentum_20d' AS "column", count_if(price_momentum_20d IS NULL OR isnan(price_momentum_20d)) AS missing, count(*) AS n FROM lab
  UNION ALL SELECT 'volume_momentum_5d' AS "column", count_if(volume_momentum_5d IS NULL OR isnan(volume_momentum_5d)) AS missing, count(*) AS n FROM lab
  UNION ALL SELECT 'volatility_20d' AS "column", count_if(volatility_20d IS NULL OR isnan(volatility_20d)) AS missing, count(*) AS n FROM lab
  UNION ALL SELECT 'volatility_ratio' AS "column", count_if(volatility_ratio IS NULL OR isnan(volatility_ratio)) AS missing, count(*) AS n FROM lab
  UNION ALL SELECT 'high_low_range' AS "column", count_if(high_low_range IS NULL OR isnan(high_low_range)) AS missing, count(*) AS n FROM lab
  UNION ALL SELECT 'close_to_high_ratio' AS "column", count_if(close_to_high_ratio IS NULL OR isnan(close_to_high_ratio)) AS missing, count(*) AS n FROM lab
  UNION ALL SELECT 'volume_ratio_20d' AS "column", count_if(volume_ratio_20d IS NULL OR isnan(volume_ratio_20d)) AS missing, count(*) AS n FROM lab
  UNION ALL SELECT 'atr_14' AS "column", count_if(atr_14 IS NULL OR isnan(atr_14)) AS missing, count(*) AS n FROM lab
  UNION ALL SELECT 'adx' AS "column", count_if(adx IS NULL OR isnan(adx)) AS missing, count(*) AS n FROM lab
  UNION ALL SELECT 'stochastic_k' AS "column", count_if(stochastic_k IS NULL OR isnan(stochastic_k)) AS missing, count(*) AS n FROM lab
  UNION ALL SELECT 'stochastic_d' AS "column", count_if(stochastic_d IS NULL OR isnan(stochastic_d)) AS missing, count(*) AS n FROM lab
  UNION ALL SELECT 'vwap_distance' AS "column", count_if(vwap_distance IS NULL OR isnan(vwap_distance)) AS missing, count(*) AS n FROM lab
  UNION ALL SELECT 'obv_ratio' AS "column", count_if(obv_ratio IS NULL OR isnan(obv_ratio)) AS missing, count(*) AS n FROM lab
  UNION ALL SELECT 'market_return' AS "column", count_if(market_return IS NULL OR isnan(market_return)) AS missing, count(*) AS n FROM lab
  UNION ALL SELECT 'sector_return' AS "column", count_if(sector_return IS NULL OR isnan(sector_return)) AS missing, count(*) AS n FROM lab
  UNION ALL SELECT 'vix_level' AS "column", count_if(vix_level IS NULL OR isnan(vix_level)) AS missing, count(*) AS n FROM lab
  UNION ALL SELECT 'relative_strength' AS "column", count_if(relative_strength IS NULL OR isnan(relative_strength)) AS missing, count(*) AS n FROM lab
  UNION ALL SELECT 'label' AS "column", count_if(label IS NULL) AS missing, count(*) AS n FROM lab
)
SELECT "column", missing, CASE WHEN n > 0 THEN CAST(printf('%.2f', 100.0 * missing / n) AS DOUBLE) ELSE 0.0 END AS pct FROM m
