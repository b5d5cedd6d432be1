WITH t AS (
  SELECT seq,
         regexp_replace(ticker, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g') AS ticker,
         regexp_replace(name, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g') AS name,
         coalesce(regexp_replace(exchange, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g'), '') AS exchange
  FROM listings
)
SELECT seq, ticker, name, exchange, lower(ticker) AS ticker_lower
FROM t WHERE ticker IS NOT NULL AND ticker <> '' AND name IS NOT NULL AND name <> ''
