_req_t AS (
  SELECT regexp_replace(ticker, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g') AS ticker, seq FROM listings
),
requested AS (SELECT ticker, min(seq) AS first_seq FROM _req_t WHERE ticker IS NOT NULL AND ticker <> '' GROUP BY ticker)
