-- Clean lines with an age, split at 24.
SELECT *, CASE WHEN age < 24 THEN 'rookie' WHEN age >= 24 THEN 'senior' END AS cohort FROM (SELECT * FROM players WHERE bref_team_id IS DISTINCT FROM 'TOT' AND pos IS DISTINCT FROM 'G') c WHERE age IS NOT NULL
