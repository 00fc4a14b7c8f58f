SELECT c.name AS competition,
       CAST(CASE WHEN (count(m.home_goals + m.away_goals)) <> 0 THEN sign(sum(m.home_goals + m.away_goals)) * ((200 * 1 * abs(sum(m.home_goals + m.away_goals)) + (count(m.home_goals + m.away_goals))) // (2 * (count(m.home_goals + m.away_goals)))) / 100.0 END AS DECIMAL(18,2)) AS average_goals
FROM matches m
JOIN seasons s ON s.id = m.season_id
JOIN competitions c ON c.id = s.competition_id
WHERE m.status = 'FINISHED'
GROUP BY c.id, c.name
ORDER BY average_goals DESC NULLS FIRST
