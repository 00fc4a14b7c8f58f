-- Every roster entry meets, for each day on which its season had results, all results up to that day.
WITH results AS (
  SELECT * FROM ({{team_match_results}})
), days AS (
  SELECT DISTINCT season_id, match_date FROM results
), entry AS (
  SELECT row_number() OVER () AS entry, * FROM ({{season_participants}})
), table_of_day AS (
  SELECT e.entry, e.competition_id, e.season_id, d.match_date, e.team_id, e.team_name, count(r.match_id) AS played,
         coalesce(sum(r.win), 0) AS wins, coalesce(sum(r.draw), 0) AS draws, coalesce(sum(r.loss), 0) AS losses,
         coalesce(sum(r.goals_for), 0) AS goals_for, coalesce(sum(r.goals_against), 0) AS goals_against,
         coalesce(sum(r.goal_difference), 0) AS goal_difference, coalesce(sum(r.points), 0) AS points
  FROM entry e
  JOIN days d ON d.season_id = e.season_id
  LEFT JOIN results r ON r.season_id = e.season_id AND r.team_id = e.team_id AND r.match_date <= d.match_date
  GROUP BY ALL
)
SELECT competition_id, season_id, match_date,
       CAST(row_number() OVER (
           PARTITION BY competition_id, season_id, match_date
           ORDER BY points DESC, goal_difference DESC, goals_for DESC, team_name ASC NULLS LAST, team_id
       ) AS INTEGER) AS position,
       team_id, team_name, played, wins, draws, losses, goals_for, goals_against, goal_difference, points
FROM table_of_day
