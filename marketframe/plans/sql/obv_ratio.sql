WITH {{clean_bars}},
a AS (
  SELECT ticker, date, close, volume,
         row_number() OVER (PARTITION BY ticker ORDER BY date) AS r,
         lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev
  FROM bars
), b AS (
  SELECT ticker, date, r,
         sum(CASE WHEN r = 1 THEN volume ELSE sign(close - prev) * volume END)
           OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS obv
  FROM a
)
SELECT ticker, date,
       CASE WHEN r >= 20 THEN obv / (abs(avg(obv) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)) + 1e-9) END AS obv_ratio
FROM b
