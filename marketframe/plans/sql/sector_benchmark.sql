WITH {{fundamentals}}, {{benchmarks}}
SELECT CAST(ticker AS VARCHAR) AS ticker, label, CAST(pe_fair AS DOUBLE) AS pe_fair,
       CAST(growth_strong AS DOUBLE) AS growth_strong, CAST(margin_healthy AS DOUBLE) AS margin_healthy
FROM benchmarks
