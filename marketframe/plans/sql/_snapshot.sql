{{clean_bars}},
recent AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS back
  FROM bars WHERE date > DATE '2025-06-30' AND date <= DATE '2025-12-31'
),
snapshot AS (
  SELECT ticker,
         CAST(floor(avg(volume) FILTER (WHERE back <= 30)) AS BIGINT) AS avg_volume_30d,
         max(volume) FILTER (WHERE back = 1) AS latest_volume,
         CASE WHEN arg_min(close, date) <> 0
              THEN CAST(printf('%.2f', (arg_max(close, date) - arg_min(close, date)) / arg_min(close, date) * 100) AS DOUBLE)
         END AS price_change_6m,
         list(close ORDER BY date) FILTER (WHERE back <= 60) AS price_history,
         list(volume ORDER BY date) FILTER (WHERE back <= 90) AS volume_history
  FROM recent GROUP BY ticker
),
closes60 AS (
  SELECT ticker, date, close, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev
  FROM recent WHERE back <= 60
),
stats AS (
  SELECT ticker, count(*) AS n, avg(close) AS m, stddev_pop(close) AS sd, max(close) = min(close) AS flat,
         arg_max(close, date) AS last,
         stddev_pop(close / prev - 1) * sqrt(252) AS vol
  FROM closes60 GROUP BY ticker
)
