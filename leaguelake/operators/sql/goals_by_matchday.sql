SELECT c.name AS competition, m.matchday,
       CAST(sum(m.home_goals + m.away_goals) AS BIGINT) AS total_goals
FROM matches m
JOIN seasons s ON s.id = m.season_id
JOIN competitions c ON c.id = s.competition_id
WHERE m.status = 'FINISHED'
GROUP BY c.id, c.name, m.matchday
ORDER BY total_goals DESC NULLS FIRST
