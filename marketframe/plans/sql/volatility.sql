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
