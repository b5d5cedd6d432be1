WITH RECURSIVE {{ranked_bars}},
s12 AS (SELECT ticker, avg(close) AS e FROM rb WHERE r <= 12 GROUP BY ticker HAVING count(*) = 12),
s26 AS (SELECT ticker, avg(close) AS e FROM rb WHERE r <= 26 GROUP BY ticker HAVING count(*) = 26),
e12 AS (
  SELECT rb.ticker, rb.r, s12.e FROM rb JOIN s12 USING (ticker) WHERE rb.r = 12
  UNION ALL
  SELECT rb.ticker, rb.r, (1 - 2.0 / 13) * e12.e + 2.0 / 13 * rb.close
  FROM e12 JOIN rb ON rb.ticker = e12.ticker AND rb.r = e12.r + 1
),
e26 AS (
  SELECT rb.ticker, rb.r, s26.e FROM rb JOIN s26 USING (ticker) WHERE rb.r = 26
  UNION ALL
  SELECT rb.ticker, rb.r, (1 - 2.0 / 27) * e26.e + 2.0 / 27 * rb.close
  FROM e26 JOIN rb ON rb.ticker = e26.ticker AND rb.r = e26.r + 1
),
m AS (SELECT e26.ticker, e26.r, e12.e - e26.e AS macd FROM e26 JOIN e12 ON e12.ticker = e26.ticker AND e12.r = e26.r),
s9 AS (SELECT ticker, avg(macd) AS e FROM m WHERE r BETWEEN 26 AND 34 GROUP BY ticker HAVING count(*) = 9),
sig AS (
  SELECT m.ticker, m.r, s9.e FROM m JOIN s9 USING (ticker) WHERE m.r = 34
  UNION ALL
  SELECT m.ticker, m.r, (1 - 2.0 / 10) * sig.e + 2.0 / 10 * m.macd
  FROM sig JOIN m ON m.ticker = sig.ticker AND m.r = sig.r + 1
)
SELECT rb.ticker, rb.date, m.macd, sig.e AS macd_signal, m.macd - sig.e AS macd_hist
FROM rb LEFT JOIN m ON rb.ticker = m.ticker AND rb.r = m.r
        LEFT JOIN sig ON rb.ticker = sig.ticker AND rb.r = sig.r
