WITH RECURSIVE {{panel}}
SELECT * FROM panel WHERE (rsi_14 IS NOT NULL AND NOT isnan(rsi_14) AND NOT isinf(rsi_14)) AND (rsi_21 IS NOT NULL AND NOT isnan(rsi_21) AND NOT isinf(rsi_21)) AND (macd IS NOT NULL AND NOT isnan(macd) AND NOT isinf(macd)) AND (macd_signal IS NOT NULL AND NOT isnan(macd_signal) AND NOT isinf(macd_signal)) AND (macd_hist IS NOT NULL AND NOT isnan(macd_hist) AND NOT isinf(macd_hist)) AND (bb_lower IS NOT NULL AND NOT isnan(bb_lower) AND NOT isinf(bb_lower)) AND (bb_middle IS NOT NULL AND NOT isnan(bb_middle) AND NOT isinf(bb_middle)) AND (bb_upper IS NOT NULL AND NOT isnan(bb_upper) AND NOT isinf(bb_upper)) AND (bb_width IS NOT NULL AND NOT isnan(bb_width) AND NOT isinf(bb_width)) AND (sma_20 IS NOT NULL AND NOT isnan(sma_20) AND NOT isinf(sma_20)) AND (sma_50 IS NOT NULL AND NOT isnan(sma_50) AND NOT isinf(sma_50)) AND (ema_12 IS NOT NULL AND NOT isnan(ema_12) AND NOT isinf(ema_12)) AND (ema_26 IS NOT NULL AND NOT isnan(ema_26) AND NOT isinf(ema_26)) AND (sma_cross IS NOT NULL AND NOT isnan(sma_cross) AND NOT isinf(sma_cross)) AND (price_above_bb IS NOT NULL AND NOT isnan(price_above_bb) AND NOT isinf(price_above_bb)) AND (price_momentum_5d IS NOT NULL AND NOT isnan(price_momentum_5d) AND NOT isinf(price_momentum_5d)) AND (price_momentum_10d IS NOT NULL AND NOT isnan(price_momentum_10d) AND NOT isinf(price_momentum_10d)) AND (price_momentum_20d IS NOT NULL AND NOT isnan(price_momentum_20d) AND NOT isinf(price_momentum_20d)) AND (volume_momentum_5d IS NOT NULL AND NOT isnan(volume_momentum_5d) AND NOT isinf(volume_momentum_5d)) AND (volatility_20d IS NOT NULL AND NOT isnan(volatility_20d) AND NOT isinf(volatility_20d)) AND (volatility_ratio IS NOT NULL AND NOT isnan(volatility_ratio) AND NOT isinf(volatility_ratio)) AND (high_low_range IS NOT NULL AND NOT isnan(high_low_range) AND NOT isinf(high_low_range)) AND (close_to_high_ratio IS NOT NULL AND NOT isnan(close_to_high_ratio) AND NOT isinf(close_to_high_ratio)) AND (volume_ratio_20d IS NOT NULL AND NOT isnan(volume_ratio_20d) AND NOT isinf(volume_ratio_20d)) AND (atr_14 IS NOT NULL AND NOT isnan(atr_14) AND NOT isinf(atr_14)) AND (adx IS NOT NULL AND NOT isnan(adx) AND NOT isinf(adx)) AND (stochastic_k IS NOT NULL AND NOT isnan(stochastic_k) AND NOT isinf(stochastic_k)) AND (stochastic_d IS NOT NULL AND NOT isnan(stochastic_d) AND NOT isinf(stochastic_d)) AND (vwap_distance IS NOT NULL AND NOT isnan(vwap_distance) AND NOT isinf(vwap_distance)) AND (obv_ratio IS NOT NULL AND NOT isnan(obv_ratio) AND NOT isinf(obv_ratio)) AND (market_return IS NOT NULL AND NOT isnan(market_return) AND NOT isinf(market_return)) AND (sector_return IS NOT NULL AND NOT isnan(sector_return) AND NOT isinf(sector_return)) AND (vix_level IS NOT NULL AND NOT isnan(vix_level) AND NOT isinf(vix_level)) AND (relative_strength IS NOT NULL AND NOT isnan(relative_strength) AND NOT isinf(relative_strength))
