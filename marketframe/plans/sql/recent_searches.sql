WITH last AS (
  SELECT user_id, ticker, max(ts) AS last_ts FROM search_log WHERE ticker IS NOT NULL GROUP BY user_id, ticker
), ranked AS (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY last_ts DESC, ticker ASC) AS INTEGER) AS rank,
         ticker, last_ts
  FROM last
)
SELECT * FROM ranked WHERE rank <= 5
