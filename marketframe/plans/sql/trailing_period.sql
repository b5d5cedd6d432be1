WITH {{clean_bars}}
SELECT * FROM bars WHERE date > DATE '2025-06-30' AND date <= DATE '2025-12-31'
