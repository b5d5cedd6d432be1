WITH {{fundamentals}}
SELECT ticker,
       CASE WHEN debt_to_equity IS NULL THEN NULL WHEN debt_to_equity < 0.5 THEN 'Low'
            WHEN debt_to_equity <= 1.5 THEN 'Moderate' ELSE 'High' END AS leverage,
       CASE WHEN market_cap >= 10e9 THEN 'Large' WHEN market_cap >= 2e9 THEN 'Mid' WHEN market_cap > 0 THEN 'Small' END AS size
FROM latest WHERE status = 'ok'
