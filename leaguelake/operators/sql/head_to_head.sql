SELECT team_id, min(team_name) AS team_name, opponent_id, min(opponent_name) AS opponent_name,
       count(*) AS played, count(*) FILTER (win = 1) AS wins, count(*) FILTER (draw = 1) AS draws, count(*) FILTER (loss = 1) AS losses,
       CAST(coalesce(sum(goals_for), 0) AS BIGINT) AS goals_for, CAST(coalesce(sum(goals_against), 0) AS BIGINT) AS goals_against
FROM ({{team_match_results}})
WHERE team_id <> opponent_id
GROUP BY team_id, opponent_id
