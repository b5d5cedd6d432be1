_landed AS (
  SELECT regexp_replace(ticker, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g') AS ticker,
         CAST(try_strptime(substr("Date", 1, 10), '%Y-%m-%d') AS DATE) AS date,
         CASE WHEN isnan("Open") THEN NULL ELSE "Open" END AS open,
         CASE WHEN isnan("High") THEN NULL ELSE "High" END AS high,
         CASE WHEN isnan("Low") THEN NULL ELSE "Low" END AS low,
         CASE WHEN isnan("Close") THEN NULL ELSE "Close" END AS close,
         "Volume" AS volume, landed_at
  FROM bar_landing
),
bars AS (
  SELECT ticker, date, open, high, low, close, volume
  FROM _landed
  WHERE ticker IS NOT NULL AND ticker <> '' AND date IS NOT NULL AND open IS NOT NULL
    AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY landed_at) = 1
)
