WITH {{snapshot}}, {{requested}},
pts AS (
  SELECT ticker, list({'time': strftime(date, '%Y-%m-%d'), 'value': CAST(printf('%.2f', close) AS DOUBLE)} ORDER BY date) AS points
  FROM recent GROUP BY ticker
)
SELECT r.ticker, coalesce(p.points, []) AS points, coalesce(len(p.points), 0) > 5 AS shown,
       CASE WHEN s.price_change_6m IS NULL OR s.price_change_6m >= 0 THEN 'up' ELSE 'down' END AS trend
FROM requested r LEFT JOIN pts p ON r.ticker = p.ticker LEFT JOIN snapshot s ON r.ticker = s.ticker
