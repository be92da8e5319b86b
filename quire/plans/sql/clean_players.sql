-- Player lines without season totals and generic guards.
SELECT * FROM players WHERE bref_team_id IS DISTINCT FROM 'TOT' AND pos IS DISTINCT FROM 'G'
