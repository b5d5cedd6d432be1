WITH {{clean_bars}},
w AS (
  SELECT ticker, date, CAST(volume AS DOUBLE) AS v,
         row_number() OVER (PARTITION BY ticker ORDER BY date) AS r,
         CAST(lag(volume, 5) OVER (PARTITION BY ticker ORDER BY date) AS DOUBLE) AS v5
  FROM bars
)
SELECT ticker, date,
       CASE WHEN r > 5 THEN
         CASE WHEN v5 <> 0 THEN (v / v5 - 1) * 100 WHEN v > 0 THEN 'inf'::DOUBLE WHEN v < 0 THEN '-inf'::DOUBLE END
       END AS volume_momentum_5d
FROM w
