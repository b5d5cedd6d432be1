WITH m AS (
  SELECT memo_id, ticker,
         regexp_replace(regexp_replace(regexp_replace(memo, '^-+', ''), '^[\r\n]+', ''),
                        '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g') AS m
  FROM memos
)
SELECT memo_id, ticker,
       nullif(upper(regexp_extract(m, '(?i)VERDICT:\s*(STRONG BUY|STRONG SELL|BUY|SELL|HOLD)', 1)), '') AS verdict,
       regexp_replace(m, '(?i)VERDICT:[^\r\n]*(\r\n|\n|\r)?', '', 'g') AS body
FROM m
