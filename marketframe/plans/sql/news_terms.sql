WITH t AS (
  SELECT seq, regexp_replace(ticker, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g') AS ticker,
         regexp_replace(name, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g') AS name
  FROM listings
), req AS (SELECT DISTINCT ticker FROM t WHERE ticker IS NOT NULL AND ticker <> ''),
named AS (
  SELECT ticker, arg_min(name, seq) AS company FROM t
  WHERE ticker IS NOT NULL AND ticker <> '' AND name IS NOT NULL AND name <> '' GROUP BY ticker
), c AS (
  SELECT req.ticker,
         regexp_replace(replace(replace(replace(replace(coalesce(named.company, req.ticker), ' Limited', ''), ' Inc.', ''),
                                        ' Corporation', ''), ' Corp.', ''),
                        '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g') AS clean_name,
         replace(replace(req.ticker, '.NS', ''), '.BO', '') AS bare_ticker
  FROM req LEFT JOIN named ON req.ticker = named.ticker
)
SELECT ticker, clean_name, bare_ticker,
       list_filter(list_transform(regexp_split_to_array(clean_name, '[\s\pZ\x0B\x85]+'), lambda w: lower(w)),
                   lambda w: length(w) > 4) AS name_words,
       [ticker, clean_name || ' stock', clean_name || ' stock', clean_name || ' shares', bare_ticker || ' NSE'] AS queries
FROM c
