-- Every roster entry meets the finished matches of its season in which it plays. h and a say how often
-- a match counts for it at home and away: once for each pair of stored rows of the two teams.
WITH copies AS (SELECT id, count(*) AS n FROM teams GROUP BY id
), entry AS (
  SELECT row_number() OVER () AS entry, * FROM ({{season_participants}})
), met AS (
  SELECT e.entry, coalesce(m.winner, '') AS winner, m.home_goals AS hg, m.away_goals AS ag,
         if(m.home_team_id = e.team_id, x.n * y.n, 0) AS h, if(m.away_team_id = e.team_id, x.n * y.n, 0) AS a
  FROM entry e
  JOIN matches m ON m.season_id = e.season_id AND m.status = 'FINISHED'
  JOIN copies x ON x.id = m.home_team_id
  JOIN copies y ON y.id = m.away_team_id
  WHERE e.team_id = m.home_team_id OR e.team_id = m.away_team_id
), counted AS (
  SELECT entry, sum(h) AS home_played, sum(a) AS away_played,
         sum(if(winner = 'HOME_TEAM', h, 0)) AS home_wins, sum(if(winner = 'AWAY_TEAM', a, 0)) AS away_wins,
         sum(if(winner = 'DRAW', h, 0)) AS home_draws, sum(if(winner = 'DRAW', a, 0)) AS away_draws,
         sum(if(winner = 'AWAY_TEAM', h, 0) + if(winner = 'HOME_TEAM', a, 0)) AS lost,
         coalesce(sum(hg * h), 0) + coalesce(sum(ag * a), 0) AS scored,
         coalesce(sum(ag * h), 0) + coalesce(sum(hg * a), 0) AS conceded,
         coalesce(sum((hg - ag) * (h - a)), 0) AS ahead
  FROM met GROUP BY entry
), league AS (
  SELECT e.*, CAST(coalesce(home_played + away_played, 0) AS BIGINT) AS played,
         CAST(coalesce(home_wins + away_wins, 0) AS BIGINT) AS wins,
         CAST(coalesce(home_draws + away_draws, 0) AS BIGINT) AS draws, CAST(coalesce(lost, 0) AS BIGINT) AS losses,
         CAST(coalesce(scored, 0) AS BIGINT) AS goals_for, CAST(coalesce(conceded, 0) AS BIGINT) AS goals_against,
         CAST(coalesce(ahead, 0) AS BIGINT) AS goal_difference,
         CAST(coalesce(home_played, 0) AS BIGINT) AS home_played, CAST(coalesce(home_wins, 0) AS BIGINT) AS home_wins,
         CAST(coalesce(3 * home_wins + home_draws, 0) AS BIGINT) AS home_points,
         CAST(coalesce(away_played, 0) AS BIGINT) AS away_played, CAST(coalesce(away_wins, 0) AS BIGINT) AS away_wins,
         CAST(coalesce(3 * away_wins + away_draws, 0) AS BIGINT) AS away_points
  FROM entry e LEFT JOIN counted c ON c.entry = e.entry
)
SELECT CAST(row_number() OVER (
           PARTITION BY competition_id, season_id
           ORDER BY home_points + away_points DESC, goal_difference DESC, goals_for DESC, team_name ASC NULLS LAST, team_id
       ) AS INTEGER) AS position,
       competition_id, competition_code, competition_name, season_id, season, team_id, team_name,
       played, wins, draws, losses, goals_for, goals_against, goal_difference, home_points + away_points AS points,
       home_played, home_wins, home_points, CAST(CASE WHEN home_played <> 0 THEN sign(home_points) * ((200 * abs(home_points) + home_played) // (2 * home_played)) / 100.0 END AS DECIMAL(18,2)) AS home_points_per_match,
       away_played, away_wins, away_points, CAST(CASE WHEN away_played <> 0 THEN sign(away_points) * ((200 * abs(away_points) + away_played) // (2 * away_played)) / 100.0 END AS DECIMAL(18,2)) AS away_points_per_match
FROM league
