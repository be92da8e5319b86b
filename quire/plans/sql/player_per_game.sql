-- Per-game averages of every clean line.
SELECT row_id, player, bref_team_id,
  CASE WHEN g <> 0 THEN mp / g END AS mp_pg, CASE WHEN g <> 0 THEN pts / g END AS pts_pg,
  CASE WHEN g <> 0 THEN ast / g END AS ast_pg, CASE WHEN g <> 0 THEN trb / g END AS trb_pg,
  CASE WHEN g <> 0 THEN stl / g END AS stl_pg, CASE WHEN g <> 0 THEN blk / g END AS blk_pg
FROM (SELECT * FROM players WHERE bref_team_id IS DISTINCT FROM 'TOT' AND pos IS DISTINCT FROM 'G')
