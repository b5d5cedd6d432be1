{{panel}},
_split_date AS (
  SELECT date AS split_date FROM (
    SELECT date, row_number() OVER (ORDER BY date) - 1 AS pos FROM panel
  ) WHERE pos = (SELECT CAST(floor(0.8 * count(*)) AS BIGINT) FROM panel)
),
split AS (
  SELECT p.ticker, p.date, CASE WHEN p.date <= s.split_date THEN 'train' ELSE 'test' END AS split, s.split_date
  FROM panel p, _split_date s
)
