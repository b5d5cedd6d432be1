WITH {{fundamentals}}
SELECT ticker,
       CASE WHEN current_price <> 0 AND analyst_target <> 0
            THEN CAST(printf('%.1f', (analyst_target - current_price) / current_price * 100) AS DOUBLE) END AS upside
FROM latest
