WITH RECURSIVE {{ranked_bars}},
t AS (
  SELECT ticker, r, date, close,
         greatest(high - low, abs(high - prev_close), abs(low - prev_close)) AS tr
  FROM rb
),
s AS (SELECT ticker, avg(tr) AS a FROM t WHERE r BETWEEN 2 AND 15 GROUP BY ticker HAVING count(*) = 14),
a AS (
  SELECT t.ticker, t.r, s.a FROM t JOIN s USING (ticker) WHERE t.r = 15
  UNION ALL
  SELECT t.ticker, t.r, (a.a * 13 + t.tr) / 14 FROM a JOIN t ON t.ticker = a.ticker AND t.r = a.r + 1
)
SELECT t.ticker, t.date, a.a / t.close * 100 AS atr_14
FROM t LEFT JOIN a ON t.ticker = a.ticker AND t.r = a.r
