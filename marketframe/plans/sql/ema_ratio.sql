WITH RECURSIVE {{ranked_bars}},
e AS (
  SELECT ticker, r, date, close, close AS e12, close AS e26 FROM rb WHERE r = 1
  UNION ALL
  SELECT rb.ticker, rb.r, rb.date, rb.close,
         (1 - 2.0 / 13) * e.e12 + 2.0 / 13 * rb.close,
         (1 - 2.0 / 27) * e.e26 + 2.0 / 27 * rb.close
  FROM e JOIN rb ON rb.ticker = e.ticker AND rb.r = e.r + 1
)
SELECT ticker, date, e12 / close AS ema_12, e26 / close AS ema_26 FROM e
