SELECT m.id AS match_id,
       c.id AS competition_id,
       c.code AS competition_code,
       c.name AS competition_name,
       s.id AS season_id,
       lpad(CAST(year(s.start_date) AS VARCHAR), 4, '0') || '/'
         || right(lpad(CAST(year(s.end_date) AS VARCHAR), 4, '0'), 2) AS season,
       m.matchday,
       m.utc_date AS match_datetime_utc,
       CAST(DATE '1970-01-01' + CAST(floor(epoch_us(m.utc_date) / 86400000000) AS INTEGER) AS DATE) AS match_date,
       m.home_team_id,
       ht.name AS home_team,
       m.away_team_id,
       awt.name AS away_team,
       m.status,
       m.home_goals,
       m.away_goals,
       m.winner AS winner_code,
       CASE WHEN m.status = 'FINISHED' AND m.winner = 'HOME_TEAM' THEN ht.name
            WHEN m.status = 'FINISHED' AND m.winner = 'AWAY_TEAM' THEN awt.name END AS winner_team,
       CASE WHEN m.status = 'FINISHED' THEN
            CASE m.winner WHEN 'HOME_TEAM' THEN 'HOME_WIN' WHEN 'AWAY_TEAM' THEN 'AWAY_WIN'
                          WHEN 'DRAW' THEN 'DRAW' END END AS result,
       CASE WHEN m.status = 'FINISHED' THEN m.home_goals + m.away_goals END AS total_goals,
       CASE WHEN m.status = 'FINISHED' THEN m.home_goals - m.away_goals END AS goal_difference,
       CASE WHEN m.status = 'FINISHED' THEN m.winner = 'DRAW' END AS is_draw,
       CASE WHEN m.status = 'FINISHED' THEN
            CASE WHEN m.winner = 'HOME_TEAM' THEN 3 WHEN m.winner = 'DRAW' THEN 1 ELSE 0 END END AS home_points,
       CASE WHEN m.status = 'FINISHED' THEN
            CASE WHEN m.winner = 'AWAY_TEAM' THEN 3 WHEN m.winner = 'DRAW' THEN 1 ELSE 0 END END AS away_points
FROM matches m
JOIN seasons s ON s.id = m.season_id
JOIN competitions c ON c.id = s.competition_id
JOIN teams ht ON ht.id = m.home_team_id
JOIN teams awt ON awt.id = m.away_team_id
