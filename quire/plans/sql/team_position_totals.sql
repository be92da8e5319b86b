-- Line count and statistic sums by team and position.
SELECT bref_team_id, pos, count(*) AS lines,
  CAST(coalesce(sum(g), 0) AS BIGINT) AS g, CAST(coalesce(sum(mp), 0) AS BIGINT) AS mp,
  CAST(coalesce(sum(pts), 0) AS BIGINT) AS pts, CAST(coalesce(sum(ast), 0) AS BIGINT) AS ast,
  CAST(coalesce(sum(trb), 0) AS BIGINT) AS trb, CAST(coalesce(sum(stl), 0) AS BIGINT) AS stl,
  CAST(coalesce(sum(blk), 0) AS BIGINT) AS blk
FROM (SELECT * FROM players WHERE bref_team_id IS DISTINCT FROM 'TOT' AND pos IS DISTINCT FROM 'G') GROUP BY bref_team_id, pos
