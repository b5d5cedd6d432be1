bench(sector, pe_fair, growth_strong, margin_healthy) AS (
  VALUES ('Basic Materials', 16.0, 0.05, 0.08), ('Communication Services', 22.0, 0.10, 0.15),
         ('Consumer Cyclical', 25.0, 0.10, 0.08), ('Consumer Defensive', 20.0, 0.06, 0.07),
         ('Energy', 14.0, 0.05, 0.10), ('Financial Services', 15.0, 0.07, 0.20),
         ('Healthcare', 22.0, 0.08, 0.12), ('Industrials', 20.0, 0.07, 0.10),
         ('Real Estate', 35.0, 0.05, 0.25), ('Technology', 30.0, 0.15, 0.15), ('Utilities', 18.0, 0.03, 0.12)
),
benchmarks AS (
  SELECT l.ticker,
         CASE WHEN cong THEN 'Conglomerate' ELSE l.sector END AS label,
         CASE WHEN cong THEN 22.0 ELSE coalesce(b.pe_fair, 22.0) END AS pe_fair,
         CASE WHEN cong THEN 0.08 ELSE coalesce(b.growth_strong, 0.10) END AS growth_strong,
         CASE WHEN cong THEN 0.10 ELSE coalesce(b.margin_healthy, 0.10) END AS margin_healthy
  FROM (SELECT *, (company_name LIKE '%Reliance%' OR company_name LIKE '%Tata%' OR company_name LIKE '%Mahindra%'
                   OR company_name LIKE '%Bajaj%' OR company_name LIKE '%Adani%' OR company_name LIKE '%Berkshire%'
                   OR company_name LIKE '%3M%' OR company_name LIKE '%GE%' OR company_name LIKE '%Softbank%'
                   OR company_name LIKE '%Samsung%') AS cong
        FROM latest WHERE status = 'ok') l
  LEFT JOIN bench b ON l.sector = b.sector
)
