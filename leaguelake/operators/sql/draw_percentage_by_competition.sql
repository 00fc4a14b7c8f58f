SELECT c.name AS competition,
       CAST(CASE WHEN (count(*)) <> 0 THEN sign(count(*) FILTER (WHERE m.winner = 'DRAW')) * ((200 * 100 * abs(count(*) FILTER (WHERE m.winner = 'DRAW')) + (count(*))) // (2 * (count(*)))) / 100.0 END AS DECIMAL(18,2)) AS draw_percentage
FROM matches m
JOIN seasons s ON s.id = m.season_id
JOIN competitions c ON c.id = s.competition_id
WHERE m.status = 'FINISHED'
GROUP BY c.id, c.name
ORDER BY draw_percentage DESC
