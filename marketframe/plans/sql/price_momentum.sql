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
