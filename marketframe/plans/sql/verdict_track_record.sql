WITH {{clean_bars}},
verdicts AS (
  SELECT memo_id, ticker, CAST(created_at AS DATE) AS day,
         nullif(upper(regexp_extract(memo, '(?i)VERDICT:\s*(STRONG BUY|STRONG SELL|BUY|SELL|HOLD)', 1)), '') AS verdict
  FROM memos
),
steps AS (SELECT ticker, date, close, lead(close, 14) OVER (PARTITION BY ticker ORDER BY date) AS later FROM bars),
entries AS (
  SELECT memo_id, any_value(verdict) AS verdict, arg_min(struct_pack(close, later), date) AS bar
  FROM verdicts v LEFT JOIN steps s ON s.ticker = v.ticker AND s.date > v.day
  WHERE verdict IS NOT NULL GROUP BY memo_id
),
returns AS (SELECT verdict, CASE WHEN bar.close <> 0 THEN (bar.later - bar.close) / bar.close * 100 END AS ret FROM entries)
SELECT verdict, count(*) AS memos, count(ret) AS measured, avg(ret) AS mean_return,
       count(*) FILTER (WHERE ret > 3) AS up, count(*) FILTER (WHERE ret < -3) AS down
FROM returns GROUP BY verdict
