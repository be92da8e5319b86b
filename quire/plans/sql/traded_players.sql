-- Names with a season-total line or lines for two or more teams.
SELECT * FROM (
  SELECT player, count(DISTINCT bref_team_id) FILTER (WHERE bref_team_id <> 'TOT') AS n_teams,
         coalesce(bool_or(bref_team_id = 'TOT'), false) AS has_total
  FROM players GROUP BY player)
WHERE has_total OR n_teams >= 2
