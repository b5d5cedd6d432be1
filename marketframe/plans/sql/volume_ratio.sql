WITH {{clean_bars}},
w AS (
  SELECT ticker, date, volume,
         row_number() OVER (PARTITION BY ticker ORDER BY date) AS r,
         avg(volume) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS m
  FROM bars
)
SELECT ticker, date, CASE WHEN r >= 20 THEN volume / (m + 1e-9) END AS volume_ratio_20d FROM w
