WITH t AS (
  SELECT regexp_replace(ticker, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g') AS ticker, seq FROM listings
), req AS (SELECT ticker, min(seq) AS first_seq FROM t WHERE ticker IS NOT NULL AND ticker <> '' GROUP BY ticker),
done AS (
  SELECT DISTINCT regexp_replace(ticker, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g') AS ticker
  FROM bar_landing WHERE landed_at <= TIMESTAMPTZ '2025-09-01 06:00:00+00'
)
SELECT ticker, first_seq FROM req WHERE ticker NOT IN (SELECT ticker FROM done WHERE ticker IS NOT NULL)
