WITH RECURSIVE {{panel}},
skipped AS (
  SELECT ticker, count(*) AS bars FROM (WITH {{clean_bars}} SELECT * FROM bars) GROUP BY ticker HAVING count(*) < 60
)
SELECT ['rsi_14', 'rsi_21', 'macd', 'macd_signal', 'macd_hist', 'bb_lower', 'bb_middle', 'bb_upper', 'bb_width',
        'sma_20', 'sma_50', 'ema_12', 'ema_26', 'sma_cross', 'price_above_bb',
        'price_momentum_5d', 'price_momentum_10d', 'price_momentum_20d', 'volume_momentum_5d',
        'volatility_20d', 'volatility_ratio', 'high_low_range', 'close_to_high_ratio', 'volume_ratio_20d',
        'atr_14', 'adx', 'stochastic_k', 'stochastic_d', 'vwap_distance', 'obv_ratio',
        'market_return', 'sector_return', 'vix_level', 'relative_strength'] AS feature_cols,
       (SELECT count(*) FROM panel) AS total_rows,
       (SELECT count(DISTINCT ticker) FROM panel) AS unique_tickers,
       CAST(0.03 AS DOUBLE) AS dead_zone, CAST(14 AS INTEGER) AS forward_days,
       (SELECT min(date) FROM panel) AS start_date, (SELECT max(date) FROM panel) AS end_date,
       (SELECT count_if(label = 1) FROM panel) AS up, (SELECT count_if(label = 0) FROM panel) AS down,
       coalesce((SELECT list({'ticker': ticker, 'bars': bars} ORDER BY ticker) FROM skipped), []) AS skipped,
       CAST([] AS VARCHAR[]) AS error_tickers
