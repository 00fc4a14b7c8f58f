-- Wins are counted for each team id first; every distinct name of that id then takes them over, once
-- for each stored row that carries it.
WITH won AS (
  SELECT CASE winner WHEN 'HOME_TEAM' THEN home_team_id WHEN 'AWAY_TEAM' THEN away_team_id END AS id, count(*) AS n
  FROM matches WHERE status = 'FINISHED' GROUP BY 1
), named AS (
  SELECT id, name, count(*) AS copies FROM teams GROUP BY id, name
)
SELECT name AS team, CAST(n * copies AS BIGINT) AS wins
FROM named JOIN won USING (id)
ORDER BY wins DESC, id, name NULLS LAST
LIMIT 1
