WITH RECURSIVE {{ranked_bars}},
d AS (
  SELECT ticker, r, date, high - prev_high AS up, prev_low - low AS down FROM rb
),
dm AS (
  SELECT ticker, r, date,
         CASE WHEN up > down AND up > 0 THEN up ELSE 0 END AS pdm,
         CASE WHEN down > up AND down > 0 THEN down ELSE 0 END AS mdm
  FROM d
),
s AS (SELECT ticker, avg(pdm) AS p, avg(mdm) AS m FROM dm WHERE r BETWEEN 2 AND 15 GROUP BY ticker HAVING count(*) = 14),
pm AS (
  SELECT dm.ticker, dm.r, s.p, s.m FROM dm JOIN s USING (ticker) WHERE dm.r = 15
  UNION ALL
  SELECT dm.ticker, dm.r, (pm.p * 13 + dm.pdm) / 14, (pm.m * 13 + dm.mdm) / 14
  FROM pm JOIN dm ON dm.ticker = pm.ticker AND dm.r = pm.r + 1
),
dx AS (SELECT ticker, r, CASE WHEN p + m = 0 THEN 0 ELSE 100 * abs(p - m) / (p + m) END AS dx FROM pm),
s2 AS (SELECT ticker, avg(dx) AS a FROM dx WHERE r BETWEEN 15 AND 28 GROUP BY ticker HAVING count(*) = 14),
a AS (
  SELECT dx.ticker, dx.r, s2.a FROM dx JOIN s2 USING (ticker) WHERE dx.r = 28
  UNION ALL
  SELECT dx.ticker, dx.r, (a.a * 13 + dx.dx) / 14 FROM a JOIN dx ON dx.ticker = a.ticker AND dx.r = a.r + 1
)
SELECT rb.ticker, rb.date, a.a AS adx FROM rb LEFT JOIN a ON rb.ticker = a.ticker AND rb.r = a.r
