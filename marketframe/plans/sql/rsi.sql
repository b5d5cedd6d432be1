WITH RECURSIVE {{ranked_bars}},
g AS (
  SELECT ticker, r, date, greatest(close - prev_close, 0) AS gain, greatest(prev_close - close, 0) AS loss FROM rb
),
s14 AS (SELECT ticker, avg(gain) AS gg, avg(loss) AS ll FROM g WHERE r BETWEEN 2 AND 15 GROUP BY ticker HAVING count(*) = 14),
s21 AS (SELECT ticker, avg(gain) AS gg, avg(loss) AS ll FROM g WHERE r BETWEEN 2 AND 22 GROUP BY ticker HAVING count(*) = 21),
a14 AS (
  SELECT g.ticker, g.r, s14.gg, s14.ll FROM g JOIN s14 USING (ticker) WHERE g.r = 15
  UNION ALL
  SELECT g.ticker, g.r, (a14.gg * 13 + g.gain) / 14, (a14.ll * 13 + g.loss) / 14
  FROM a14 JOIN g ON g.ticker = a14.ticker AND g.r = a14.r + 1
),
a21 AS (
  SELECT g.ticker, g.r, s21.gg, s21.ll FROM g JOIN s21 USING (ticker) WHERE g.r = 22
  UNION ALL
  SELECT g.ticker, g.r, (a21.gg * 20 + g.gain) / 21, (a21.ll * 20 + g.loss) / 21
  FROM a21 JOIN g ON g.ticker = a21.ticker AND g.r = a21.r + 1
)
SELECT rb.ticker, rb.date,
       CASE WHEN a14.gg + a14.ll <> 0 THEN 100 * a14.gg / (a14.gg + a14.ll) END AS rsi_14,
       CASE WHEN a21.gg + a21.ll <> 0 THEN 100 * a21.gg / (a21.gg + a21.ll) END AS rsi_21
FROM rb LEFT JOIN a14 ON rb.ticker = a14.ticker AND rb.r = a14.r
        LEFT JOIN a21 ON rb.ticker = a21.ticker AND rb.r = a21.r
