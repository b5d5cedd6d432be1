WITH RECURSIVE {{split}},
tr AS (
  SELECT p.label FROM panel p JOIN split s ON p.ticker = s.ticker AND p.date = s.date
  WHERE s.split = 'train' AND (p.rsi_14 IS NOT NULL AND NOT isnan(p.rsi_14) AND NOT isinf(p.rsi_14)) AND (p.rsi_21 IS NOT NULL AND NOT isnan(p.rsi_21) AND NOT isinf(p.rsi_21)) AND (p.macd IS NOT NULL AND NOT isnan(p.macd) AND NOT isinf(p.macd)) AND (p.macd_signal IS NOT NULL AND NOT isnan(p.macd_signal) AND NOT isinf(p.macd_signal)) AND (p.macd_hist IS NOT NULL AND NOT isnan(p.macd_hist) AND NOT isinf(p.macd_hist)) AND (p.bb_lower IS NOT NULL AND NOT isnan(p.bb_lower) AND NOT isinf(p.bb_lower)) AND (p.bb_middle IS NOT NULL AND NOT isnan(p.bb_middle) AND NOT isinf(p.bb_middle)) AND (p.bb_upper IS NOT NULL AND NOT isnan(p.bb_upper) AND NOT isinf(p.bb_upper)) AND (p.bb_width IS NOT NULL AND NOT isnan(p.bb_width) AND NOT isinf(p.bb_width)) AND (p.sma_20 IS NOT NULL AND NOT isnan(p.sma_20) AND NOT isinf(p.sma_20)) AND (p.sma_50 IS NOT NULL AND NOT isnan(p.sma_50) AND NOT isinf(p.sma_50)) AND (p.ema_12 IS NOT NULL AND NOT isnan(p.ema_12) AND NOT isinf(p.ema_12)) AND (p.ema_26 IS NOT NULL AND NOT isnan(p.ema_26) AND NOT isinf(p.ema_26)) AND (p.sma_cross IS NOT NULL AND NOT isnan(p.sma_cross) AND NOT isinf(p.sma_cross)) AND (p.price_above_bb IS NOT NULL AND NOT isnan(p.price_above_bb) AND NOT isinf(p.price_above_bb)) AND (p.price_momentum_5d IS NOT NULL AND NOT isnan(p.price_momentum_5d) AND NOT isinf(p.price_momentum_5d)) AND (p.price_momentum_10d IS NOT NULL AND NOT isnan(p.price_momentum_10d) AND NOT isinf(p.price_momentum_10d)) AND (p.price_momentum_20d IS NOT NULL AND NOT isnan(p.price_momentum_20d) AND NOT isinf(p.price_momentum_20d)) AND (p.volume_momentum_5d IS NOT NULL AND NOT isnan(p.volume_momentum_5d) AND NOT isinf(p.volume_momentum_5d)) AND (p.volatility_20d IS NOT NULL AND NOT isnan(p.volatility_20d) AND NOT isinf(p.volatility_20d)) AND (p.volatility_ratio IS NOT NULL AND NOT isnan(p.volatility_ratio) AND NOT isinf(p.volatility_ratio)) AND (p.high_low_range IS NOT NULL AND NOT isnan(p.high_low_range) AND NOT isinf(p.high_low_range)) AND (p.close_to_high_ratio IS NOT NULL AND NOT isnan(p.close_to_high_ratio) AND NOT isinf(p.close_to_high_ratio)) AND (p.volume_ratio_20d IS NOT NULL AND NOT isnan(p.volume_ratio_20d) AND NOT isinf(p.volume_ratio_20d)) AND (p.atr_14 IS NOT NULL AND NOT isnan(p.atr_14) AND NOT isinf(p.atr_14)) AND (p.adx IS NOT NULL AND NOT isnan(p.adx) AND NOT isinf(p.adx)) AND (p.stochastic_k IS NOT NULL AND NOT isnan(p.stochastic_k) AND NOT isinf(p.stochastic_k)) AND (p.stochastic_d IS NOT NULL AND NOT isnan(p.stochastic_d) AND NOT isinf(p.stochastic_d)) AND (p.vwap_distance IS NOT NULL AND NOT isnan(p.vwap_distance) AND NOT isinf(p.vwap_distance)) AND (p.obv_ratio IS NOT NULL AND NOT isnan(p.obv_ratio) AND NOT isinf(p.obv_ratio)) AND (p.market_return IS NOT NULL AND NOT isnan(p.market_return) AND NOT isinf(p.market_return)) AND (p.sector_return IS NOT NULL AND NOT isnan(p.sector_return) AND NOT isinf(p.sector_return)) AND (p.vix_level IS NOT NULL AND NOT isnan(p.vix_level) AND NOT isinf(p.vix_level)) AND (p.relative_strength IS NOT NULL AND NOT isnan(p.relative_strength) AND NOT isinf(p.relative_strength))
), c AS (SELECT label, count(*) AS rows FROM tr GROUP BY label)
SELECT CAST(label AS INTEGER) AS label, rows,
       CASE WHEN label = 0 THEN 1.0 ELSE (SELECT rows FROM c WHERE label = 0) / (SELECT rows FROM c WHERE label = 1) END AS weight
FROM c
