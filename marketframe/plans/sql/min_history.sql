WITH {{clean_bars}}
SELECT ticker, count(*) AS bars FROM bars GROUP BY ticker HAVING count(*) < 60
