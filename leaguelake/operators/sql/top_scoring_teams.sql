WITH pairs AS (
  SELECT t.id, t.name,
         CASE WHEN t.id = m.home_team_id THEN m.home_goals ELSE m.away_goals END AS goals
  FROM teams t
  JOIN matches m ON t.id = m.home_team_id OR t.id = m.away_team_id
  WHERE m.status = 'FINISHED'
), per_team AS (
  SELECT id, name, CAST(CASE WHEN (count(*)) <> 0 THEN sign(sum(goals)) * ((200 * 1 * abs(sum(goals)) + (count(*))) // (2 * (count(*)))) / 100.0 END AS DECIMAL(18,2)) AS goals_per_match
  FROM pairs GROUP BY id, name
)
SELECT name AS team, goals_per_match
FROM per_team
ORDER BY goals_per_match DESC NULLS FIRST, id, name NULLS LAST
LIMIT 10
