WITH {{clean_bars}},
t AS (
  SELECT regexp_replace(ticker, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g') AS ticker FROM listings
), req AS (SELECT DISTINCT ticker FROM t WHERE ticker IS NOT NULL AND ticker <> ''),
per AS (SELECT ticker, count(*) AS n, min(date) AS first_date, max(date) AS last_date FROM bars GROUP BY ticker)
SELECT req.ticker, CASE WHEN per.n IS NULL THEN 'failed' ELSE 'completed' END AS status,
       coalesce(per.n, 0) AS rows, per.first_date, per.last_date
FROM req LEFT JOIN per ON req.ticker = per.ticker
