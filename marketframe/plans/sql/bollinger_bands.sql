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
