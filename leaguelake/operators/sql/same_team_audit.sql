SELECT id AS match_id, season_id, home_team_id AS team_id, status
FROM matches
WHERE home_team_id = away_team_id
