WITH scores AS (
  SELECT c.id AS competition_id, c.name AS competition, CAST(isodow(m.utc_date AT TIME ZONE 'UTC') AS INTEGER) AS weekday,
         CAST(m.home_goals + m.away_goals AS HUGEINT) AS goals
  FROM matches m, seasons s, competitions c
  WHERE m.season_id = s.id AND s.competition_id = c.id AND m.status = 'FINISHED')
SELECT competition_id, competition, weekday, count(*) AS matches,
       CAST(sign(sum(goals)) * ((200 * abs(sum(goals)) + count(goals)) // (2 * nullif(count(goals), 0))) / 100.0 AS DECIMAL(18,2)) AS goals_per_match
FROM scores
GROUP BY ALL
