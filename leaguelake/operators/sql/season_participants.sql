SELECT st.season_id, c.id AS competition_id, c.code AS competition_code,
       c.name AS competition_name, lpad(CAST(year(s.start_date) AS VARCHAR), 4, '0') || '/'
         || right(lpad(CAST(year(s.end_date) AS VARCHAR), 4, '0'), 2) AS season, st.team_id, t.name AS team_name
FROM season_teams st
JOIN seasons s ON s.id = st.season_id
JOIN competitions c ON c.id = s.competition_id
JOIN teams t ON t.id = st.team_id
