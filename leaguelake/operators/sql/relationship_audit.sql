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
