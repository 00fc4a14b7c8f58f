SELECT season_id, team_id
FROM season_teams
