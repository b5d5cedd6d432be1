WITH {{fundamentals}}, {{benchmarks}}
SELECT b.ticker,
       CASE WHEN l.pe_ratio IS NULL OR l.pe_ratio = 0 THEN 'N/A'
            WHEN l.pe_ratio > 1.3 * b.pe_fair THEN 'Expensive' WHEN l.pe_ratio > 0.7 * b.pe_fair THEN 'Fair'
            ELSE 'Cheap' END AS pe_signal,
       CASE WHEN l.revenue_growth IS NULL OR l.revenue_growth = 0 THEN 'N/A'
            WHEN l.revenue_growth >= b.growth_strong THEN 'Strong'
            WHEN l.revenue_growth >= b.growth_strong * 0.5 THEN 'Moderate' ELSE 'Weak' END AS growth_signal,
       CASE WHEN l.profit_margins IS NULL OR l.profit_margins = 0 THEN 'N/A'
            WHEN l.profit_margins >= b.margin_healthy THEN 'Healthy' WHEN l.profit_margins > 0 THEN 'Thin'
            ELSE 'Negative' END AS margin_signal,
       CASE WHEN l.free_cash_flow > 0 THEN 'Strong generator' WHEN l.free_cash_flow < 0 THEN 'Negative generator'
            ELSE 'Data unavailable' END AS fcf_signal
FROM benchmarks b JOIN latest l ON b.ticker = l.ticker
