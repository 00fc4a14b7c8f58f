SELECT 'valid_season_dates' AS check_name, 'seasons' AS table_name,
       count(*) FILTER (WHERE NOT (end_date >= start_date)) AS failures FROM seasons
UNION ALL
SELECT 'valid_current_matchday', 'seasons', count(*) FILTER (WHERE NOT (current_matchday > 0)) FROM seasons
UNION ALL
SELECT 'valid_matchday', 'matches', count(*) FILTER (WHERE NOT (matchday > 0)) FROM matches
UNION ALL
SELECT 'valid_home_goals', 'matches', count(*) FILTER (WHERE NOT (home_goals >= 0)) FROM matches
UNION ALL
SELECT 'valid_away_goals', 'matches', count(*) FILTER (WHERE NOT (away_goals >= 0)) FROM matches
