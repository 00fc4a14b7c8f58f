WITH tests AS (
SELECT 'not_null' AS test_name, table_name, column_name, failures FROM (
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
) nn
UNION ALL
SELECT 'unique', 'competitions', 'id', (SELECT count(*) FROM (SELECT id FROM competitions WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) d)
UNION ALL
SELECT 'unique', 'seasons', 'id', (SELECT count(*) FROM (SELECT id FROM seasons WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) d)
UNION ALL
SELECT 'unique', 'teams', 'id', (SELECT count(*) FROM (SELECT id FROM teams WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) d)
UNION ALL
SELECT 'unique', 'matches', 'id', (SELECT count(*) FROM (SELECT id FROM matches WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) d)
UNION ALL
SELECT 'unique', 'competitions', 'code', (SELECT count(*) FROM (SELECT code FROM competitions WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1) d)
UNION ALL
SELECT 'relationships', child_table, child_column, failures FROM (
SELECT 'seasons' AS child_table, 'competition_id' AS child_column, 'competitions' AS parent_table, 'id' AS parent_column,
       count(*) AS failures
FROM seasons ch
WHERE ch.competition_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM competitions pa WHERE pa.id = ch.competition_id)
UNION ALL
SELECT 'season_teams' AS child_table, 'season_id' AS child_column, 'seasons' AS parent_table, 'id' AS parent_column,
       count(*) AS failures
FROM season_teams ch
WHERE ch.season_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM seasons pa WHERE pa.id = ch.season_id)
UNION ALL
SELECT 'season_teams' AS child_table, 'team_id' AS child_column, 'teams' AS parent_table, 'id' AS parent_column,
       count(*) AS failures
FROM season_teams ch
WHERE ch.team_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM teams pa WHERE pa.id = ch.team_id)
UNION ALL
SELECT 'matches' AS child_table, 'season_id' AS child_column, 'seasons' AS parent_table, 'id' AS parent_column,
       count(*) AS failures
FROM matches ch
WHERE ch.season_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM seasons pa WHERE pa.id = ch.season_id)
UNION ALL
SELECT 'matches' AS child_table, 'home_team_id' AS child_column, 'teams' AS parent_table, 'id' AS parent_column,
       count(*) AS failures
FROM matches ch
WHERE ch.home_team_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM teams pa WHERE pa.id = ch.home_team_id)
UNION ALL
SELECT 'matches' AS child_table, 'away_team_id' AS child_column, 'teams' AS parent_table, 'id' AS parent_column,
       count(*) AS failures
FROM matches ch
WHERE ch.away_team_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM teams pa WHERE pa.id = ch.away_team_id)
) r
UNION ALL
SELECT 'accepted_values', 'matches', 'status', (SELECT count(DISTINCT status) FROM matches WHERE status IS NOT NULL AND status NOT IN ('SCHEDULED', 'TIMED', 'IN_PLAY', 'PAUSED', 'FINISHED', 'SUSPENDED', 'POSTPONED', 'CANCELLED', 'AWARDED'))
UNION ALL
SELECT 'accepted_values', 'matches', 'winner', (SELECT count(DISTINCT winner) FROM matches WHERE winner IS NOT NULL AND winner NOT IN ('HOME_TEAM', 'AWAY_TEAM', 'DRAW'))
UNION ALL
SELECT 'no_same_team_in_match', 'matches', 'home_team_id,away_team_id', (SELECT count(*) FROM matches WHERE home_team_id = away_team_id)
)
SELECT test_name, table_name, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed
FROM tests
