-- Five best teams per stat (ast, pts, trb) and position (PG, SG, SF, PF, C).
WITH c AS (SELECT * FROM players WHERE bref_team_id IS DISTINCT FROM 'TOT' AND pos IS DISTINCT FROM 'G'),
l AS (SELECT pos, bref_team_id, stat, value FROM (SELECT * FROM c WHERE pos IN ('PG', 'SG', 'SF', 'PF', 'C'))
      UNPIVOT INCLUDE NULLS (value FOR stat IN (ast, pts, trb))),
t AS (SELECT stat, pos, bref_team_id, CAST(coalesce(sum(value), 0) AS BIGINT) AS total FROM l GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY stat, pos ORDER BY total DESC, bref_team_id) AS INT) AS position FROM t)
SELECT stat, pos, position, bref_team_id, total FROM r WHERE position <= 5
