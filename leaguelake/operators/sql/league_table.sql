WITH standings AS (
{{team_standings}}
)
SELECT competition_code, season_id, season, position, team_name, played, wins, draws, losses,
       goals_for, goals_against, goal_difference, points
FROM standings
ORDER BY competition_code, season_id, position
