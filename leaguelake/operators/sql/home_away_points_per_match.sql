WITH standings AS (
{{team_standings}}
)
SELECT competition_code, season_id, season, team_id, team_name, home_points_per_match,
       away_points_per_match
FROM standings
