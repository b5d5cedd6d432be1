WITH {{clean_bars}},
latest AS (
  SELECT * FROM _landed
  WHERE ticker IS NOT NULL AND ticker <> '' AND date IS NOT NULL AND open IS NOT NULL
    AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY landed_at DESC) = 1
)
SELECT ticker, date, b.close AS stored_close, b.volume AS stored_volume, l.open, l.high, l.low, l.close, l.volume, l.landed_at
FROM latest l JOIN bars b USING (ticker, date)
WHERE (l.open, l.high, l.low, l.close, l.volume) <> (b.open, b.high, b.low, b.close, b.volume)
