WITH {{clean_bars}},
a AS (
  SELECT ticker, date, close,
         row_number() OVER (PARTITION BY ticker ORDER BY date) AS r,
         min(low) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS lo,
         max(high) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS hi
  FROM bars
), b AS (
  SELECT *, CASE WHEN r >= 14 AND hi <> lo THEN 100 * (close - lo) / (hi - lo) END AS raw FROM a
), k AS (
  SELECT *,
         CASE WHEN count(raw) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3
              THEN avg(raw) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS stochastic_k
  FROM b
)
SELECT ticker, date, stochastic_k,
       CASE WHEN count(stochastic_k) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3
            THEN avg(stochastic_k) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS stochastic_d
FROM k
