SELECT match_id, competition_id, competition_code, competition_name, season_id, season, matchday, match_date,
       if(at_home, home_team_id, away_team_id) AS team_id, if(at_home, home_team, away_team) AS team_name,
       if(at_home, away_team_id, home_team_id) AS opponent_id, if(at_home, away_team, home_team) AS opponent_name,
       if(at_home, 'HOME', 'AWAY') AS venue,
       if(at_home, home_goals, away_goals) AS goals_for, if(at_home, away_goals, home_goals) AS goals_against,
       if(at_home, 1, -1) * (home_goals - away_goals) AS goal_difference,
       if(points = 3, 'WIN', if(points = 1, 'DRAW', 'LOSS')) AS result,
       points, CAST(points = 3 AS INTEGER) AS win, CAST(points = 1 AS INTEGER) AS draw,
       CAST(coalesce(winner_code = if(at_home, 'AWAY_TEAM', 'HOME_TEAM'), FALSE) AS INTEGER) AS loss
FROM (SELECT f.*, v.at_home, if(v.at_home, f.home_points, f.away_points) AS points
      FROM ({{fct_matches}}) f CROSS JOIN (SELECT unnest([TRUE, FALSE]) AS at_home) v
      WHERE f.status = 'FINISHED')
