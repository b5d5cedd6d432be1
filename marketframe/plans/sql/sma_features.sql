WITH {{clean_bars}},
w AS (
  SELECT ticker, date, close,
         row_number() OVER (PARTITION BY ticker ORDER BY date) AS r,
         avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS m20,
         avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS m50,
         max(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
           = min(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS same
  FROM bars
)
SELECT ticker, date,
       CASE WHEN r >= 20 THEN CASE WHEN close <> 0 THEN m20 / close WHEN m20 > 0 THEN 'inf'::DOUBLE WHEN m20 < 0 THEN '-inf'::DOUBLE END END AS sma_20,
       CASE WHEN r >= 50 THEN CASE WHEN close <> 0 THEN m50 / close WHEN m50 > 0 THEN 'inf'::DOUBLE WHEN m50 < 0 THEN '-inf'::DOUBLE END END AS sma_50,
       CAST(CASE WHEN r >= 50 AND m20 > m50 AND NOT same THEN 1 ELSE 0 END AS INTEGER) AS sma_cross
FROM w
