WITH RECURSIVE {{panel}},
c AS (SELECT count_if(label = 1) AS up, count_if(label = 0) AS down FROM panel)
SELECT up, down, up + down AS total,
       CASE WHEN up + down > 0 THEN 100.0 * up / (up + down) ELSE 0.0 END AS up_pct,
       CASE WHEN up + down > 0 THEN 100.0 * down / (up + down) ELSE 0.0 END AS down_pct,
       abs(CASE WHEN up + down > 0 THEN 100.0 * up / (up + down) ELSE 0.0 END
           - CASE WHEN up + down > 0 THEN 100.0 * down / (up + down) ELSE 0.0 END) > 15 AS imbalanced,
       down / greatest(up, 1) AS suggested_weight
FROM c
