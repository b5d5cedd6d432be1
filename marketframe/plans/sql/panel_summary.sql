WITH {{clean_bars}}
SELECT count(*) AS rows, count(DISTINCT ticker) AS tickers, min(date) AS first_date, max(date) AS last_date
FROM bars
