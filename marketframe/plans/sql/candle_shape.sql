WITH {{clean_bars}}
SELECT ticker, date,
       CASE WHEN close <> 0 THEN (high - low) / close * 100
            WHEN high - low > 0 THEN 'inf'::DOUBLE WHEN high - low < 0 THEN '-inf'::DOUBLE END AS high_low_range,
       CASE WHEN high <> 0 THEN close / high
            WHEN close > 0 THEN 'inf'::DOUBLE WHEN close < 0 THEN '-inf'::DOUBLE END AS close_to_high_ratio
FROM bars
