{{panel_rows}},
panel AS (
  SELECT * FROM panel_rows WHERE label IS NOT NULL AND (rsi_14 IS NOT NULL AND NOT isnan(rsi_14)) AND (rsi_21 IS NOT NULL AND NOT isnan(rsi_21)) AND (macd IS NOT NULL AND NOT isnan(macd)) AND (macd_signal IS NOT NULL AND NOT isnan(macd_signal)) AND (macd_hist IS NOT NULL AND NOT isnan(macd_hist)) AND (bb_lower IS NOT NULL AND NOT isnan(bb_lower)) AND (bb_middle IS NOT NULL AND NOT isnan(bb_middle)) AND (bb_upper IS NOT NULL AND NOT isnan(bb_upper)) AND (bb_width IS NOT NULL AND NOT isnan(bb_width)) AND (sma_20 IS NOT NULL AND NOT isnan(sma_20)) AND (sma_50 IS NOT NULL AND NOT isnan(sma_50)) AND (ema_12 IS NOT NULL AND NOT isnan(ema_12)) AND (ema_26 IS NOT NULL AND NOT isnan(ema_26)) AND sma_cross IS NOT NULL AND price_above_bb IS NOT NULL AND (price_momentum_5d IS NOT NULL AND NOT isnan(price_momentum_5d)) AND (price_momentum_10d IS NOT NULL AND NOT isnan(price_momentum_10d)) AND (price_momentum_20d IS NOT NULL AND NOT isnan(price_momentum_20d)) AND (volume_momentum_5d IS NOT NULL AND NOT isnan(volume_momentum_5d)) AND (volatility_20d IS NOT NULL AND NOT isnan(volatility_20d)) AND (volatility_ratio IS NOT NULL AND NOT isnan(volatility_ratio)) AND (high_low_range IS NOT NULL AND NOT isnan(high_low_range)) AND (close_to_high_ratio IS NOT NULL AND NOT isnan(close_to_high_ratio)) AND (volume_ratio_20d IS NOT NULL AND NOT isnan(volume_ratio_20d)) AND (atr_14 IS NOT NULL AND NOT isnan(atr_14)) AND (adx IS NOT NULL AND NOT isnan(adx)) AND (stochastic_k IS NOT NULL AND NOT isnan(stochastic_k)) AND (stochastic_d IS NOT NULL AND NOT isnan(stochastic_d)) AND (vwap_distance IS NOT NULL AND NOT isnan(vwap_distance)) AND (obv_ratio IS NOT NULL AND NOT isnan(obv_ratio)) AND (market_return IS NOT NULL AND NOT isnan(market_return)) AND (sector_return IS NOT NULL AND NOT isnan(sector_return)) AND (vix_level IS NOT NULL AND NOT isnan(vix_level)) AND (relative_strength IS NOT NULL AND NOT isnan(relative_strength))
)
