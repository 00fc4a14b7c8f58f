SELECT 'competitions' AS table_name, 'code' AS column_name, CAST(10 AS INTEGER) AS max_length, count(*) FILTER (WHERE length(code) > 10) AS failures FROM competitions
UNION ALL
SELECT 'competitions' AS table_name, 'name' AS column_name, CAST(100 AS INTEGER) AS max_length, count(*) FILTER (WHERE length(name) > 100) AS failures FROM competitions
UNION ALL
SELECT 'teams' AS table_name, 'name' AS column_name, CAST(150 AS INTEGER) AS max_length, count(*) FILTER (WHERE length(name) > 150) AS failures FROM teams
UNION ALL
SELECT 'teams' AS table_name, 'short_name' AS column_name, CAST(100 AS INTEGER) AS max_length, count(*) FILTER (WHERE length(short_name) > 100) AS failures FROM teams
UNION ALL
SELECT 'teams' AS table_name, 'tla' AS column_name, CAST(10 AS INTEGER) AS max_length, count(*) FILTER (WHERE length(tla) > 10) AS failures FROM teams
UNION ALL
SELECT 'matches' AS table_name, 'status' AS column_name, CAST(30 AS INTEGER) AS max_length, count(*) FILTER (WHERE length(status) > 30) AS failures FROM matches
UNION ALL
SELECT 'matches' AS table_name, 'winner' AS column_name, CAST(20 AS INTEGER) AS max_length, count(*) FILTER (WHERE length(winner) > 20) AS failures FROM matches
