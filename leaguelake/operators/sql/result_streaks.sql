WITH played AS (
  SELECT DISTINCT id, utc_date, home_team_id, away_team_id, winner
  FROM matches
  WHERE status = 'FINISHED' AND winner IN ('HOME_TEAM', 'DRAW', 'AWAY_TEAM') AND home_team_id <> away_team_id
), results AS (
  SELECT home_team_id AS team_id, utc_date, id, CASE winner WHEN 'HOME_TEAM' THEN 1 WHEN 'DRAW' THEN 2 ELSE 3 END AS result FROM played
  UNION ALL
  SELECT away_team_id, utc_date, id, CASE winner WHEN 'AWAY_TEAM' THEN 1 WHEN 'DRAW' THEN 2 ELSE 3 END FROM played
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY utc_date, id, result) AS place FROM results
), flagged AS (
  SELECT team_id, utc_date, place, streak, list_contains(goes_on, result) AS inside
  FROM numbered, (VALUES ('winning', [1]), ('unbeaten', [1, 2]), ('winless', [2, 3]), ('losing', [3])) AS kinds(streak, goes_on)
), runs AS (
  SELECT *, count(*) FILTER (NOT inside) OVER (PARTITION BY team_id, streak ORDER BY place) AS breaks FROM flagged
), lengths AS (
  SELECT team_id, streak, breaks, count(*) AS length, min(utc_date) AS first_match, max(utc_date) AS last_match
  FROM runs WHERE inside GROUP BY team_id, streak, breaks
)
SELECT team_id, streak, length, first_match, last_match
FROM lengths
QUALIFY row_number() OVER (PARTITION BY team_id, streak ORDER BY length DESC, breaks) = 1
