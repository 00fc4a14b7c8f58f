SELECT 'competitions' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS failures FROM competitions
UNION ALL
SELECT 'competitions' AS table_name, 'code' AS column_name, count(*) FILTER (WHERE code IS NULL) AS failures FROM competitions
UNION ALL
SELECT 'seasons' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS failures FROM seasons
UNION ALL
SELECT 'seasons' AS table_name, 'competition_id' AS column_name, count(*) FILTER (WHERE competition_id IS NULL) AS failures FROM seasons
UNION ALL
SELECT 'teams' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS failures FROM teams
UNION ALL
SELECT 'teams' AS table_name, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS failures FROM teams
UNION ALL
SELECT 'season_teams' AS table_name, 'season_id' AS column_name, count(*) FILTER (WHERE season_id IS NULL) AS failures FROM season_teams
UNION ALL
SELECT 'season_teams' AS table_name, 'team_id' AS column_name, count(*) FILTER (WHERE team_id IS NULL) AS failures FROM season_teams
UNION ALL
SELECT 'matches' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS failures FROM matches
UNION ALL
SELECT 'matches' AS table_name, 'season_id' AS column_name, count(*) FILTER (WHERE season_id IS NULL) AS failures FROM matches
UNION ALL
SELECT 'matches' AS table_name, 'home_team_id' AS column_name, count(*) FILTER (WHERE home_team_id IS NULL) AS failures FROM matches
UNION ALL
SELECT 'matches' AS table_name, 'away_team_id' AS column_name, count(*) FILTER (WHERE away_team_id IS NULL) AS failures FROM matches
UNION ALL
SELECT 'matches' AS table_name, 'status' AS column_name, count(*) FILTER (WHERE status IS NULL) AS failures FROM matches
