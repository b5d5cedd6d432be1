{{clean_bars}},
rb AS (
  SELECT ticker, date, high, low, close, row_number() OVER (PARTITION BY ticker ORDER BY date) AS r,
         lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close,
         lag(high) OVER (PARTITION BY ticker ORDER BY date) AS prev_high,
         lag(low) OVER (PARTITION BY ticker ORDER BY date) AS prev_low
  FROM bars
)
