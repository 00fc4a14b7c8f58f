SELECT t.name AS team,
       count(*) AS home_matches,
       count(*) FILTER (WHERE m.winner = 'HOME_TEAM') AS home_wins,
       CAST(CASE WHEN (count(*)) <> 0 THEN sign(count(*) FILTER (WHERE m.winner = 'HOME_TEAM')) * ((200 * 100 * abs(count(*) FILTER (WHERE m.winner = 'HOME_TEAM')) + (count(*))) // (2 * (count(*)))) / 100.0 END AS DECIMAL(18,2)) AS home_win_percentage
FROM matches m
JOIN teams t ON t.id = m.home_team_id
WHERE m.status = 'FINISHED'
GROUP BY t.id, t.name
ORDER BY home_win_percentage DESC
