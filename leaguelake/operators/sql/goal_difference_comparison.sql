WITH standings AS (
{{team_standings}}
)
SELECT competition_code, season_id, season, team_id, team_name, goal_difference
FROM standings
ORDER BY competition_code, season_id, goal_difference DESC, position
