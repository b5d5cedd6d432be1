WITH roles(market, role, symbol) AS (
  VALUES ('india', 'market', '^NSEI'), ('india', 'sector', '^NSEBANK'), ('india', 'volatility', '^INDIAVIX'),
         ('us', 'market', 'SPY'), ('us', 'sector', 'QQQ'), ('us', 'volatility', '^VIX')
), idx AS (
  SELECT DISTINCT ON (i.symbol, i.date) r.market, r.role, i.symbol, i.date,
         CASE WHEN isnan(i.close) THEN NULL ELSE i.close END AS close
  FROM index_bars i JOIN roles r ON i.symbol = r.symbol
  WHERE i.date > DATE '2025-09-30' AND i.date <= DATE '2025-12-31'
), v AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS n,
         (close / lag(close) OVER (PARTITION BY symbol ORDER BY date) - 1) * 100 AS ret
  FROM idx WHERE close IS NOT NULL
), c AS (
  SELECT *, CASE WHEN n >= 21 THEN sum(ret) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS cum
  FROM v
), allrows AS (
  SELECT idx.market, idx.role, idx.date, idx.close, c.ret, c.cum
  FROM idx LEFT JOIN c ON idx.symbol = c.symbol AND idx.date = c.date
), regime AS (
  SELECT market, date,
         max(CASE WHEN role = 'market' THEN ret END) AS market_return,
         max(CASE WHEN role = 'sector' THEN ret END) AS sector_return,
         max(CASE WHEN role = 'volatility' THEN close END) AS vix_level,
         max(CASE WHEN role = 'market' THEN cum END) AS market_cum20
  FROM allrows GROUP BY market, date
), latest AS (
  SELECT m.market,
         coalesce((SELECT market_return FROM regime r WHERE r.market = m.market AND market_return IS NOT NULL ORDER BY date DESC LIMIT 1), 0.0) AS market_return,
         coalesce((SELECT sector_return FROM regime r WHERE r.market = m.market AND sector_return IS NOT NULL ORDER BY date DESC LIMIT 1), 0.0) AS sector_return,
         coalesce((SELECT vix_level FROM regime r WHERE r.market = m.market AND vix_level IS NOT NULL ORDER BY date DESC LIMIT 1), 15.0) AS vix_level,
         coalesce((SELECT market_cum20 FROM regime r WHERE r.market = m.market AND market_cum20 IS NOT NULL ORDER BY date DESC LIMIT 1), 0.0) AS market_cum20
  FROM (VALUES ('india'), ('us')) m(market)
), t AS (
  SELECT regexp_replace(ticker, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g') AS ticker FROM listings
), req AS (SELECT DISTINCT ticker FROM t WHERE ticker IS NOT NULL AND ticker <> '')
SELECT req.ticker,
       CASE WHEN upper(req.ticker) LIKE '%.NS' OR upper(req.ticker) LIKE '%.BO' THEN 'india' ELSE 'us' END AS market,
       l.market_return, l.sector_return, l.vix_level, l.market_cum20
FROM req JOIN latest l
  ON l.market = CASE WHEN upper(req.ticker) LIKE '%.NS' OR upper(req.ticker) LIKE '%.BO' THEN 'india' ELSE 'us' END
