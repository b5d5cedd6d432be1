WITH {{clean_bars}},
w AS (
  SELECT ticker, date, close, lead(close, 14) OVER (PARTITION BY ticker ORDER BY date) AS ahead FROM bars
), f AS (
  SELECT ticker, date,
         CASE WHEN ahead IS NULL THEN NULL
              WHEN close <> 0 THEN (ahead - close) / close * 100
              WHEN ahead - close > 0 THEN 'inf'::DOUBLE WHEN ahead - close < 0 THEN '-inf'::DOUBLE END AS fwd
  FROM w
)
SELECT ticker, date, CAST(CASE WHEN fwd > 3 THEN 1 ELSE 0 END AS INTEGER) AS label FROM f WHERE fwd > 3 OR fwd < -3
