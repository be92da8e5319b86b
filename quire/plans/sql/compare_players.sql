-- First clean line (least row_id) of each (cohort, player) as stat/value pairs.
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cohort, player ORDER BY row_id) AS rn FROM (SELECT *, CASE WHEN age < 24 THEN 'rookie' WHEN age >= 24 THEN 'senior' END AS cohort FROM (SELECT * FROM players WHERE bref_team_id IS DISTINCT FROM 'TOT' AND pos IS DISTINCT FROM 'G') c WHERE age IS NOT NULL)) WHERE rn = 1)
SELECT cohort, player, stat, CAST(value AS INT) AS value, row_id FROM f
UNPIVOT INCLUDE NULLS (value FOR stat IN (g, mp, pts, ast, trb, stl, blk))
