SELECT c.name AS competition,
       CAST(sum(m.home_goals) AS BIGINT) AS home_goals,
       CAST(sum(m.away_goals) AS BIGINT) AS away_goals,
       CAST(sum(m.home_goals) - sum(m.away_goals) AS BIGINT) AS difference
FROM matches m
JOIN seasons s ON s.id = m.season_id
JOIN competitions c ON c.id = s.competition_id
WHERE m.status = 'FINISHED'
GROUP BY c.id, c.name
ORDER BY difference DESC NULLS FIRST
