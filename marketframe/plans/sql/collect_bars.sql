WITH {{clean_bars}}
SELECT * FROM bars
