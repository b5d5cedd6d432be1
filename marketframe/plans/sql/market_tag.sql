WITH t AS (
  SELECT seq,
         upper(regexp_replace(ticker, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g')) AS ticker,
         regexp_replace(name, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g') AS name
  FROM listings
)
SELECT seq, ticker,
       CASE WHEN ticker LIKE '%.NS' OR ticker LIKE '%.BO' THEN 'india' ELSE 'us' END AS market,
       CASE WHEN ticker LIKE '%.NS' OR ticker LIKE '%.BO' THEN '₹' ELSE '$' END AS currency
FROM t WHERE ticker IS NOT NULL AND ticker <> '' AND name IS NOT NULL AND name <> ''
