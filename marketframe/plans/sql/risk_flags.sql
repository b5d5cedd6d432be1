WITH {{snapshot}}, {{fundamentals}}, {{requested}},
j AS (
  SELECT r.ticker, s.n, s.m, s.sd, s.flat, s.last, s.vol, sn.avg_volume_30d, sn.latest_volume,
         f.status, f.pe_ratio, f.debt_to_equity, f.current_price, f.high_52w
  FROM requested r
  LEFT JOIN stats s ON r.ticker = s.ticker
  LEFT JOIN snapshot sn ON r.ticker = sn.ticker
  LEFT JOIN latest f ON upper(r.ticker) = f.ticker
),
k AS (
  SELECT *, CASE WHEN n >= 10 AND NOT flat AND sd <> 0 THEN (last - m) / sd END AS z,
         CASE WHEN avg_volume_30d > 0 THEN latest_volume / avg_volume_30d END AS ratio,
         CASE WHEN high_52w > 0 THEN (current_price - high_52w) / high_52w * 100 END AS pct
  FROM j
),
f AS (
  SELECT ticker, status, list_filter([
    CASE WHEN abs(z) > 2 THEN {'code': 'price_zscore', 'value': abs(z)} END,
    CASE WHEN n >= 10 AND vol > 0.5 THEN {'code': 'volatility', 'value': CAST(printf('%.2f', vol * 100) AS DOUBLE)} END,
    CASE WHEN ratio > 2 THEN {'code': 'volume_spike', 'value': ratio} END,
    CASE WHEN pe_ratio > 50 THEN {'code': 'high_pe', 'value': pe_ratio} END,
    CASE WHEN pe_ratio < 0 THEN {'code': 'negative_pe', 'value': pe_ratio} END,
    CASE WHEN debt_to_equity > 2 THEN {'code': 'high_debt', 'value': debt_to_equity} END,
    CASE WHEN pct < -30 THEN {'code': 'below_52w_high', 'value': pct} END
  ], lambda x: x IS NOT NULL) AS flags
  FROM k
)
SELECT ticker, flags, CAST(len(flags) AS INTEGER) AS flag_count,
       CASE WHEN len(flags) >= 3 THEN 'HIGH' WHEN len(flags) >= 1 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
       coalesce(status, 'missing') AS status
FROM f
