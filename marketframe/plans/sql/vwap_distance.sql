WITH {{clean_bars}},
w AS (
  SELECT ticker, date, close,
         row_number() OVER (PARTITION BY ticker ORDER BY date) AS r,
         sum((high + low + close) / 3 * volume) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
           / (sum(volume) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) + 1e-9) AS vwap
  FROM bars
)
SELECT ticker, date, CASE WHEN r >= 20 THEN (close - vwap) / (vwap + 1e-9) * 100 END AS vwap_distance FROM w
