WITH {{clean_bars}},
roles(market, role, symbol) AS (
  VALUES ('india', 'market', '^NSEI'), ('india', 'sector', '^NSEBANK'), ('india', 'volatility', '^INDIAVIX')
), idx AS (
  SELECT DISTINCT ON (i.symbol, i.date) r.market, r.role, i.symbol, i.date,
         CASE WHEN isnan(i.close) THEN NULL ELSE i.close END AS close
  FROM index_bars i JOIN roles r ON i.symbol = r.symbol
), v AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS n,
         (close / lag(close) OVER (PARTITION BY symbol ORDER BY date) - 1) * 100 AS ret
  FROM idx WHERE close IS NOT NULL
), c AS (
  SELECT *, CASE WHEN n >= 21 THEN sum(ret) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS cum
  FROM v
), allrows AS (
  SELECT idx.role, idx.date, idx.close, c.ret, c.cum
  FROM idx LEFT JOIN c ON idx.symbol = c.symbol AND idx.date = c.date
), regime AS (
  SELECT date,
         max(CASE WHEN role = 'market' THEN ret END) AS market_return,
         max(CASE WHEN role = 'sector' THEN ret END) AS sector_return,
         max(CASE WHEN role = 'volatility' THEN close END) AS vix_level,
         max(CASE WHEN role = 'market' THEN cum END) AS market_cum20
  FROM allrows GROUP BY date
), m AS (
  SELECT ticker, date, row_number() OVER (PARTITION BY ticker ORDER BY date) AS r,
         close, lag(close, 20) OVER (PARTITION BY ticker ORDER BY date) AS c20
  FROM bars
)
SELECT m.ticker, m.date, g.market_return, g.sector_return, g.vix_level,
       CASE WHEN m.r > 20 THEN (m.close / m.c20 - 1) * 100 END - g.market_cum20 AS relative_strength
FROM m LEFT JOIN regime g ON m.date = g.date
