SELECT 'competitions' AS table_name, 'id' AS key_columns,
       count(*) AS failures, CAST(coalesce(sum(n), 0) AS BIGINT) AS duplicate_rows
FROM (SELECT id, count(*) AS n FROM competitions WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) d
UNION ALL
SELECT 'competitions' AS table_name, 'code' AS key_columns,
       count(*) AS failures, CAST(coalesce(sum(n), 0) AS BIGINT) AS duplicate_rows
FROM (SELECT code, count(*) AS n FROM competitions WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1) d
UNION ALL
SELECT 'seasons' AS table_name, 'id' AS key_columns,
       count(*) AS failures, CAST(coalesce(sum(n), 0) AS BIGINT) AS duplicate_rows
FROM (SELECT id, count(*) AS n FROM seasons WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) d
UNION ALL
SELECT 'seasons' AS table_name, 'competition_id,start_date,end_date' AS key_columns,
       count(*) AS failures, CAST(coalesce(sum(n), 0) AS BIGINT) AS duplicate_rows
FROM (SELECT competition_id, start_date, end_date, count(*) AS n FROM seasons WHERE competition_id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL GROUP BY competition_id, start_date, end_date HAVING count(*) > 1) d
UNION ALL
SELECT 'teams' AS table_name, 'id' AS key_columns,
       count(*) AS failures, CAST(coalesce(sum(n), 0) AS BIGINT) AS duplicate_rows
FROM (SELECT id, count(*) AS n FROM teams WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) d
UNION ALL
SELECT 'season_teams' AS table_name, 'season_id,team_id' AS key_columns,
       count(*) AS failures, CAST(coalesce(sum(n), 0) AS BIGINT) AS duplicate_rows
FROM (SELECT season_id, team_id, count(*) AS n FROM season_teams WHERE season_id IS NOT NULL AND team_id IS NOT NULL GROUP BY season_id, team_id HAVING count(*) > 1) d
UNION ALL
SELECT 'matches' AS table_name, 'id' AS key_columns,
       count(*) AS failures, CAST(coalesce(sum(n), 0) AS BIGINT) AS duplicate_rows
FROM (SELECT id, count(*) AS n FROM matches WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) d
