WITH latest AS (
  SELECT response_id,
         seq = max(seq) OVER (PARTITION BY batch_id, competition_code, endpoint, page, match_id, attempt) AS is_latest
  FROM landed_responses
), fetched AS (
  SELECT l.response_id, l.batch_id, l.competition_code, l.endpoint, l.match_id, l.attempt, l.page,
         l.seq, l.http_status,
         CASE WHEN l.body IS NOT NULL AND json_valid(l.body) THEN l.body END AS doc
  FROM landed_responses l
  JOIN latest k ON k.response_id = l.response_id
  WHERE k.is_latest
), counted AS (
  SELECT *,
         CASE WHEN http_status IS NULL THEN 'no_response'
              WHEN http_status >= 400 THEN 'http_error'
              WHEN doc IS NULL THEN 'invalid_json'
              WHEN json_type(doc) <> 'OBJECT' THEN 'not_object' END AS reason
  FROM fetched
), usable AS (
  SELECT * FROM counted WHERE reason IS NULL
), comp AS (
  SELECT response_id, batch_id, competition_code, seq, attempt,
         (json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(doc, '$.id')::VARCHAR AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807) AND (json_type(doc, '$.code') IS NOT NULL AND json_type(doc, '$.code') <> 'NULL') AND (json_type(doc, '$.name') IS NOT NULL AND json_type(doc, '$.name') <> 'NULL') AS competition_ok,
         (json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(doc, '$.id')::VARCHAR AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807) AND (json_type(doc, '$.currentSeason.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(doc, '$.currentSeason.id')::VARCHAR AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807) AND (json_type(doc, '$.currentSeason.startDate') = 'VARCHAR' AND regexp_full_match(json_extract_string(doc, '$.currentSeason.startDate'), '\d{4}-\d{2}-\d{2}') AND TRY_CAST(json_extract_string(doc, '$.currentSeason.startDate') AS DATE) IS NOT NULL)
           AND (json_type(doc, '$.currentSeason.endDate') = 'VARCHAR' AND regexp_full_match(json_extract_string(doc, '$.currentSeason.endDate'), '\d{4}-\d{2}-\d{2}') AND TRY_CAST(json_extract_string(doc, '$.currentSeason.endDate') AS DATE) IS NOT NULL) AND NOT ((json_type(doc, '$.currentSeason.currentMatchday') IS NOT NULL AND json_type(doc, '$.currentSeason.currentMatchday') <> 'NULL') AND NOT (json_type(doc, '$.currentSeason.currentMatchday') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(doc, '$.currentSeason.currentMatchday')::VARCHAR AS HUGEINT) BETWEEN -2147483648 AND 2147483647)) AS season_ok,
         CASE WHEN (json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(doc, '$.id')::VARCHAR AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807) THEN CAST(json_extract(doc, '$.id')::VARCHAR AS BIGINT) END AS id,
         json_extract_string(doc, '$.code') AS code, json_extract_string(doc, '$.name') AS name,
         CASE WHEN (json_type(doc, '$.currentSeason.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(doc, '$.currentSeason.id')::VARCHAR AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807) THEN CAST(json_extract(doc, '$.currentSeason.id')::VARCHAR AS BIGINT) END AS season_ref,
         TRY_CAST(json_extract_string(doc, '$.currentSeason.startDate') AS DATE) AS start_date,
         TRY_CAST(json_extract_string(doc, '$.currentSeason.endDate') AS DATE) AS end_date,
         CASE WHEN (json_type(doc, '$.currentSeason.currentMatchday') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(doc, '$.currentSeason.currentMatchday')::VARCHAR AS HUGEINT) BETWEEN -2147483648 AND 2147483647) THEN CAST(json_extract(doc, '$.currentSeason.currentMatchday')::VARCHAR AS INTEGER) END AS current_matchday
  FROM usable WHERE endpoint = 'competition'
), team_lists AS (
  SELECT response_id, batch_id, competition_code, seq, page, attempt, json_extract(doc, '$.teams[*]') AS items
  FROM usable WHERE endpoint = 'teams' AND json_type(doc, '$.teams') = 'ARRAY'
), team_elements AS (
  SELECT response_id, batch_id, competition_code, seq, page, attempt, CAST(u.pos - 1 AS INTEGER) AS position,
         (json_type(u.e, '$.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(u.e, '$.id')::VARCHAR AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807) AND (json_type(u.e, '$.name') IS NOT NULL AND json_type(u.e, '$.name') <> 'NULL') AS team_ok,
         CASE WHEN (json_type(u.e, '$.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(u.e, '$.id')::VARCHAR AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807) THEN CAST(json_extract(u.e, '$.id')::VARCHAR AS BIGINT) END AS id,
         json_extract_string(u.e, '$.name') AS name, json_extract_string(u.e, '$.shortName') AS short_name,
         json_extract_string(u.e, '$.tla') AS tla, json_extract_string(u.e, '$.crest') AS crest_url
  FROM team_lists, unnest(items) WITH ORDINALITY AS u(e, pos)
), match_lists AS (
  SELECT response_id, batch_id, competition_code, seq, page, attempt, json_extract(doc, '$.matches[*]') AS items
  FROM usable WHERE endpoint = 'matches' AND json_type(doc, '$.matches') = 'ARRAY'
), match_elements AS (
  SELECT response_id, batch_id, competition_code, seq, page, attempt, CAST(u.pos - 1 AS INTEGER) AS position,
         json_type(u.e, '$.status') IS NOT NULL AS has_status,
         coalesce(json_type(u.e, '$.status') = 'VARCHAR' AND json_extract_string(u.e, '$.status') IN ('SCHEDULED', 'TIMED', 'IN_PLAY', 'PAUSED', 'EXTRA_TIME', 'PENALTY_SHOOTOUT', 'FINISHED', 'SUSPENDED', 'POSTPONED', 'CANCELLED', 'AWARDED'), false) AS status_valid,
         coalesce((json_type(u.e, '$.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(u.e, '$.id')::VARCHAR AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807) AND (json_type(u.e, '$.season.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(u.e, '$.season.id')::VARCHAR AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807) AND (CASE WHEN json_type(u.e, '$.utcDate') = 'VARCHAR' AND regexp_full_match(json_extract_string(u.e, '$.utcDate'), '(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(regexp_extract(json_extract_string(u.e, '$.utcDate'), '(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?', 1) || 'T' || regexp_extract(json_extract_string(u.e, '$.utcDate'), '(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?', 2) || ':' || regexp_extract(json_extract_string(u.e, '$.utcDate'), '(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?', 3) || ':' || coalesce(nullif(regexp_extract(json_extract_string(u.e, '$.utcDate'), '(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?', 4), ''), '00') || regexp_extract(json_extract_string(u.e, '$.utcDate'), '(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?', 5) || CASE WHEN regexp_extract(json_extract_string(u.e, '$.utcDate'), '(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?', 6) IN ('', 'Z') THEN '+00:00' ELSE regexp_extract(json_extract_string(u.e, '$.utcDate'), '(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?', 6) END AS TIMESTAMPTZ) END) IS NOT NULL
           AND (json_type(u.e, '$.homeTeam.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(u.e, '$.homeTeam.id')::VARCHAR AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807) AND (json_type(u.e, '$.awayTeam.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(u.e, '$.awayTeam.id')::VARCHAR AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807)
           AND NOT ((json_type(u.e, '$.matchday') IS NOT NULL AND json_type(u.e, '$.matchday') <> 'NULL') AND NOT (json_type(u.e, '$.matchday') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(u.e, '$.matchday')::VARCHAR AS HUGEINT) BETWEEN -2147483648 AND 2147483647)) AND NOT ((json_type(u.e, '$.score.fullTime.home') IS NOT NULL AND json_type(u.e, '$.score.fullTime.home') <> 'NULL') AND NOT (json_type(u.e, '$.score.fullTime.home') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(u.e, '$.score.fullTime.home')::VARCHAR AS HUGEINT) BETWEEN -2147483648 AND 2147483647))
           AND NOT ((json_type(u.e, '$.score.fullTime.away') IS NOT NULL AND json_type(u.e, '$.score.fullTime.away') <> 'NULL') AND NOT (json_type(u.e, '$.score.fullTime.away') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(u.e, '$.score.fullTime.away')::VARCHAR AS HUGEINT) BETWEEN -2147483648 AND 2147483647)), false) AS complete,
         CASE WHEN (json_type(u.e, '$.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(u.e, '$.id')::VARCHAR AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807) THEN CAST(json_extract(u.e, '$.id')::VARCHAR AS BIGINT) END AS id,
         CASE WHEN (json_type(u.e, '$.season.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(u.e, '$.season.id')::VARCHAR AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807) THEN CAST(json_extract(u.e, '$.season.id')::VARCHAR AS BIGINT) END AS season_id,
         CASE WHEN json_type(u.e, '$.utcDate') = 'VARCHAR' AND regexp_full_match(json_extract_string(u.e, '$.utcDate'), '(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(regexp_extract(json_extract_string(u.e, '$.utcDate'), '(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?', 1) || 'T' || regexp_extract(json_extract_string(u.e, '$.utcDate'), '(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?', 2) || ':' || regexp_extract(json_extract_string(u.e, '$.utcDate'), '(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?', 3) || ':' || coalesce(nullif(regexp_extract(json_extract_string(u.e, '$.utcDate'), '(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?', 4), ''), '00') || regexp_extract(json_extract_string(u.e, '$.utcDate'), '(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?', 5) || CASE WHEN regexp_extract(json_extract_string(u.e, '$.utcDate'), '(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?', 6) IN ('', 'Z') THEN '+00:00' ELSE regexp_extract(json_extract_string(u.e, '$.utcDate'), '(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?', 6) END AS TIMESTAMPTZ) END AS utc_date,
         CASE WHEN (json_type(u.e, '$.matchday') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(u.e, '$.matchday')::VARCHAR AS HUGEINT) BETWEEN -2147483648 AND 2147483647) THEN CAST(json_extract(u.e, '$.matchday')::VARCHAR AS INTEGER) END AS matchday,
         CASE WHEN (json_type(u.e, '$.homeTeam.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(u.e, '$.homeTeam.id')::VARCHAR AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807) THEN CAST(json_extract(u.e, '$.homeTeam.id')::VARCHAR AS BIGINT) END AS home_team_id,
         CASE WHEN (json_type(u.e, '$.awayTeam.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(u.e, '$.awayTeam.id')::VARCHAR AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807) THEN CAST(json_extract(u.e, '$.awayTeam.id')::VARCHAR AS BIGINT) END AS away_team_id,
         json_extract_string(u.e, '$.status') AS status,
         CASE WHEN (json_type(u.e, '$.score.fullTime.home') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(u.e, '$.score.fullTime.home')::VARCHAR AS HUGEINT) BETWEEN -2147483648 AND 2147483647) THEN CAST(json_extract(u.e, '$.score.fullTime.home')::VARCHAR AS INTEGER) END AS home_goals,
         CASE WHEN (json_type(u.e, '$.score.fullTime.away') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(u.e, '$.score.fullTime.away')::VARCHAR AS HUGEINT) BETWEEN -2147483648 AND 2147483647) THEN CAST(json_extract(u.e, '$.score.fullTime.away')::VARCHAR AS INTEGER) END AS away_goals,
         json_extract_string(u.e, '$.score.winner') AS winner
  FROM match_lists, unnest(items) WITH ORDINALITY AS u(e, pos)
), listed AS (
  SELECT * FROM match_elements WHERE status_valid AND complete
), invalid AS (
  SELECT * FROM match_elements WHERE has_status AND NOT status_valid
), refreshes AS (
  SELECT c.batch_id, c.competition_code, c.match_id, c.attempt, c.seq,
         c.reason IS NULL AS usable,
         CASE WHEN c.reason IS NULL THEN r.status_valid ELSE false END AS status_valid,
         CASE WHEN c.reason IS NULL THEN r.status_valid AND r.complete ELSE false END AS complete,
         CASE WHEN c.reason IS NULL AND r.has_status THEN r.status END AS status,
         r.id, r.season_id, r.utc_date, r.matchday, r.home_team_id, r.away_team_id, r.status AS record_status,
         r.home_goals, r.away_goals, r.winner
  FROM counted c
  LEFT JOIN LATERAL (SELECT json_type(c.doc, '$.status') IS NOT NULL AS has_status,
         coalesce(json_type(c.doc, '$.status') = 'VARCHAR' AND json_extract_string(c.doc, '$.status') IN ('SCHEDULED', 'TIMED', 'IN_PLAY', 'PAUSED', 'EXTRA_TIME', 'PENALTY_SHOOTOUT', 'FINISHED', 'SUSPENDED', 'POSTPONED', 'CANCELLED', 'AWARDED'), false) AS status_valid,
         coalesce((json_type(c.doc, '$.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(c.doc, '$.id')::VARCHAR AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807) AND (json_type(c.doc, '$.season.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(c.doc, '$.season.id')::VARCHAR AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807) AND (CASE WHEN json_type(c.doc, '$.utcDate') = 'VARCHAR' AND regexp_full_match(json_extract_string(c.doc, '$.utcDate'), '(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(regexp_extract(json_extract_string(c.doc, '$.utcDate'), '(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?', 1) || 'T' || regexp_extract(json_extract_string(c.doc, '$.utcDate'), '(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?', 2) || ':' || regexp_extract(json_extract_string(c.doc, '$.utcDate'), '(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?', 3) || ':' || coalesce(nullif(regexp_extract(json_extract_string(c.doc, '$.utcDate'), '(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?', 4), ''), '00') || regexp_extract(json_extract_string(c.doc, '$.utcDate'), '(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?', 5) || CASE WHEN regexp_extract(json_extract_string(c.doc, '$.utcDate'), '(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?', 6) IN ('', 'Z') THEN '+00:00' ELSE regexp_extract(json_extract_string(c.doc, '$.utcDate'), '(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?', 6) END AS TIMESTAMPTZ) END) IS NOT NULL
           AND (json_type(c.doc, '$.homeTeam.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(c.doc, '$.homeTeam.id')::VARCHAR AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807) AND (json_type(c.doc, '$.awayTeam.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(c.doc, '$.awayTeam.id')::VARCHAR AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807)
           AND NOT ((json_type(c.doc, '$.matchday') IS NOT NULL AND json_type(c.doc, '$.matchday') <> 'NULL') AND NOT (json_type(c.doc, '$.matchday') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(c.doc, '$.matchday')::VARCHAR AS HUGEINT) BETWEEN -2147483648 AND 2147483647)) AND NOT ((json_type(c.doc, '$.score.fullTime.home') IS NOT NULL AND json_type(c.doc, '$.score.fullTime.home') <> 'NULL') AND NOT (json_type(c.doc, '$.score.fullTime.home') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(c.doc, '$.score.fullTime.home')::VARCHAR AS HUGEINT) BETWEEN -2147483648 AND 2147483647))
           AND NOT ((json_type(c.doc, '$.score.fullTime.away') IS NOT NULL AND json_type(c.doc, '$.score.fullTime.away') <> 'NULL') AND NOT (json_type(c.doc, '$.score.fullTime.away') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(c.doc, '$.score.fullTime.away')::VARCHAR AS HUGEINT) BETWEEN -2147483648 AND 2147483647)), false) AS complete,
         CASE WHEN (json_type(c.doc, '$.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(c.doc, '$.id')::VARCHAR AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807) THEN CAST(json_extract(c.doc, '$.id')::VARCHAR AS BIGINT) END AS id,
         CASE WHEN (json_type(c.doc, '$.season.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(c.doc, '$.season.id')::VARCHAR AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807) THEN CAST(json_extract(c.doc, '$.season.id')::VARCHAR AS BIGINT) END AS season_id,
         CASE WHEN json_type(c.doc, '$.utcDate') = 'VARCHAR' AND regexp_full_match(json_extract_string(c.doc, '$.utcDate'), '(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(regexp_extract(json_extract_string(c.doc, '$.utcDate'), '(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?', 1) || 'T' || regexp_extract(json_extract_string(c.doc, '$.utcDate'), '(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?', 2) || ':' || regexp_extract(json_extract_string(c.doc, '$.utcDate'), '(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?', 3) || ':' || coalesce(nullif(regexp_extract(json_extract_string(c.doc, '$.utcDate'), '(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?', 4), ''), '00') || regexp_extract(json_extract_string(c.doc, '$.utcDate'), '(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?', 5) || CASE WHEN regexp_extract(json_extract_string(c.doc, '$.utcDate'), '(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?', 6) IN ('', 'Z') THEN '+00:00' ELSE regexp_extract(json_extract_string(c.doc, '$.utcDate'), '(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?', 6) END AS TIMESTAMPTZ) END AS utc_date,
         CASE WHEN (json_type(c.doc, '$.matchday') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(c.doc, '$.matchday')::VARCHAR AS HUGEINT) BETWEEN -2147483648 AND 2147483647) THEN CAST(json_extract(c.doc, '$.matchday')::VARCHAR AS INTEGER) END AS matchday,
         CASE WHEN (json_type(c.doc, '$.homeTeam.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(c.doc, '$.homeTeam.id')::VARCHAR AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807) THEN CAST(json_extract(c.doc, '$.homeTeam.id')::VARCHAR AS BIGINT) END AS home_team_id,
         CASE WHEN (json_type(c.doc, '$.awayTeam.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(c.doc, '$.awayTeam.id')::VARCHAR AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807) THEN CAST(json_extract(c.doc, '$.awayTeam.id')::VARCHAR AS BIGINT) END AS away_team_id,
         json_extract_string(c.doc, '$.status') AS status,
         CASE WHEN (json_type(c.doc, '$.score.fullTime.home') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(c.doc, '$.score.fullTime.home')::VARCHAR AS HUGEINT) BETWEEN -2147483648 AND 2147483647) THEN CAST(json_extract(c.doc, '$.score.fullTime.home')::VARCHAR AS INTEGER) END AS home_goals,
         CASE WHEN (json_type(c.doc, '$.score.fullTime.away') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(c.doc, '$.score.fullTime.away')::VARCHAR AS HUGEINT) BETWEEN -2147483648 AND 2147483647) THEN CAST(json_extract(c.doc, '$.score.fullTime.away')::VARCHAR AS INTEGER) END AS away_goals,
         json_extract_string(c.doc, '$.score.winner') AS winner) r ON c.reason IS NULL
  WHERE c.endpoint = 'match' AND c.attempt BETWEEN 1 AND 2
), invalid_keys AS (
  SELECT DISTINCT batch_id, competition_code, id AS match_id FROM invalid WHERE id IS NOT NULL
), decisive AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id, competition_code, match_id ORDER BY attempt) AS rn
  FROM refreshes WHERE NOT usable OR status_valid
), resolved AS (
  SELECT k.batch_id, k.competition_code, k.match_id,
         CASE WHEN d.attempt IS NULL THEN 'skipped' WHEN d.usable AND d.complete THEN 'loaded' ELSE 'failed' END AS outcome,
         d.attempt,
         d.id, d.season_id, d.utc_date, d.matchday, d.home_team_id, d.away_team_id, d.record_status,
         d.home_goals, d.away_goals, d.winner
  FROM invalid_keys k
  LEFT JOIN decisive d ON d.batch_id = k.batch_id AND d.competition_code = k.competition_code
                      AND d.match_id = k.match_id AND d.rn = 1
), rejects AS (
  SELECT response_id, batch_id, competition_code, endpoint, page, CAST(NULL AS INTEGER) AS position,
         CAST(NULL AS BIGINT) AS match_id, reason
  FROM counted WHERE attempt = 0 AND reason IS NOT NULL
  UNION ALL
  SELECT response_id, batch_id, competition_code, endpoint, page, NULL, NULL, 'not_a_list'
  FROM usable WHERE attempt = 0 AND endpoint IN ('teams', 'matches')
    AND coalesce(json_type(doc, '$.' || endpoint), '') <> 'ARRAY'
  UNION ALL
  SELECT response_id, batch_id, competition_code, 'competition', 0, NULL, NULL, 'bad_competition'
  FROM comp WHERE attempt = 0 AND NOT (competition_ok AND season_ok)
  UNION ALL
  SELECT response_id, batch_id, competition_code, 'teams', page, position, NULL, 'bad_team'
  FROM team_elements WHERE attempt = 0 AND NOT team_ok
  UNION ALL
  SELECT response_id, batch_id, competition_code, 'matches', page, position, id, 'missing_status'
  FROM match_elements WHERE attempt = 0 AND NOT has_status
  UNION ALL
  SELECT response_id, batch_id, competition_code, 'matches', page, position, id, 'bad_match'
  FROM match_elements WHERE attempt = 0 AND has_status AND status_valid AND NOT complete
), listed_counts AS (
  SELECT batch_id, competition_code, sum(len(items)) AS listed FROM match_lists GROUP BY ALL
), loadable AS (
  SELECT batch_id, competition_code, count(*) AS n FROM (
    SELECT batch_id, competition_code FROM listed
    UNION ALL SELECT batch_id, competition_code FROM resolved WHERE outcome = 'loaded') x
  GROUP BY ALL
), without_valid AS (
  SELECT l.batch_id, l.competition_code, CAST(l.listed AS BIGINT) AS listed
  FROM listed_counts l LEFT JOIN loadable v USING (batch_id, competition_code)
  WHERE l.listed > 0 AND coalesce(v.n, 0) = 0
), incoming_matches AS (
  SELECT response_id, position, batch_id, competition_code, seq, page, id, season_id, utc_date, matchday,
         home_team_id, away_team_id, status, home_goals, away_goals, winner
  FROM listed
  UNION ALL
  SELECT a.response_id, a.position, r.batch_id, r.competition_code, a.seq, a.page, r.id, r.season_id, r.utc_date,
         r.matchday, r.home_team_id, r.away_team_id, r.record_status, r.home_goals, r.away_goals, r.winner
  FROM resolved r
  JOIN (SELECT batch_id, competition_code, id AS match_id,
               arg_max(response_id, (seq, page, position)) AS response_id,
               max((seq, page, position)) AS at
        FROM invalid WHERE id IS NOT NULL GROUP BY ALL) l
    ON l.batch_id = r.batch_id AND l.competition_code = r.competition_code AND l.match_id = r.match_id
  CROSS JOIN LATERAL (SELECT l.response_id AS response_id, l.at[1] AS seq, l.at[2] AS page, l.at[3] AS position) a
  WHERE r.outcome = 'loaded'
), violations AS (
  SELECT batch_id, competition_code, 'competitions' AS table_name, id AS record_id, 'too_long' AS rule
  FROM comp WHERE competition_ok AND (length(code) > 10 OR length(name) > 100)
  UNION ALL
  SELECT batch_id, competition_code, 'seasons', season_ref, 'end_before_start' FROM comp WHERE season_ok AND end_date < start_date
  UNION ALL
  SELECT batch_id, competition_code, 'seasons', season_ref, 'matchday' FROM comp WHERE season_ok AND current_matchday <= 0
  UNION ALL
  SELECT batch_id, competition_code, 'teams', id, 'too_long' FROM team_elements
  WHERE team_ok AND (length(name) > 150 OR coalesce(length(short_name) > 100, false) OR coalesce(length(tla) > 10, false))
  UNION ALL
  SELECT batch_id, competition_code, 'matches', id, 'matchday' FROM incoming_matches WHERE matchday <= 0
  UNION ALL
  SELECT batch_id, competition_code, 'matches', id, 'negative_goals' FROM incoming_matches WHERE home_goals < 0 OR away_goals < 0
  UNION ALL
  SELECT batch_id, competition_code, 'matches', id, 'same_team' FROM incoming_matches WHERE home_team_id = away_team_id
  UNION ALL
  SELECT batch_id, competition_code, 'matches', id, 'bad_winner' FROM incoming_matches
  WHERE winner IS NOT NULL AND winner NOT IN ('HOME_TEAM', 'AWAY_TEAM', 'DRAW')
  UNION ALL
  SELECT batch_id, competition_code, 'matches', id, 'too_long' FROM incoming_matches
  WHERE length(status) > 30 OR coalesce(length(winner) > 20, false)
  UNION ALL
  SELECT m.batch_id, m.competition_code, 'matches', m.id, 'unknown_season' FROM incoming_matches m
  WHERE NOT EXISTS (SELECT 1 FROM seasons s WHERE s.id = m.season_id)
    AND NOT EXISTS (SELECT 1 FROM comp c WHERE c.season_ok AND c.batch_id = m.batch_id AND c.season_ref = m.season_id)
  UNION ALL
  SELECT m.batch_id, m.competition_code, 'matches', m.id, 'unknown_team' FROM incoming_matches m
  WHERE EXISTS (
    SELECT 1 FROM (VALUES (m.home_team_id), (m.away_team_id)) side(team_id)
    WHERE NOT EXISTS (SELECT 1 FROM teams t WHERE t.id = side.team_id)
      AND NOT EXISTS (SELECT 1 FROM team_elements e WHERE e.team_ok AND e.batch_id = m.batch_id
                      AND e.competition_code = m.competition_code AND e.id = side.team_id))
  UNION ALL
  SELECT c.batch_id, c.competition_code, 'competitions', c.id, 'code_taken' FROM comp c
  WHERE c.competition_ok AND (
    EXISTS (SELECT 1 FROM competitions s WHERE s.code = c.code AND s.id IS DISTINCT FROM c.id)
    OR EXISTS (SELECT 1 FROM comp o WHERE o.competition_ok AND o.batch_id = c.batch_id AND o.code = c.code AND o.id IS DISTINCT FROM c.id))
  UNION ALL
  SELECT c.batch_id, c.competition_code, 'seasons', c.season_ref, 'season_taken' FROM comp c
  WHERE c.season_ok AND (
    EXISTS (SELECT 1 FROM seasons s WHERE s.competition_id = c.id AND s.start_date = c.start_date
            AND s.end_date = c.end_date AND s.id IS DISTINCT FROM c.season_ref)
    OR EXISTS (SELECT 1 FROM comp o WHERE o.season_ok AND o.batch_id = c.batch_id AND o.id = c.id
               AND o.start_date = c.start_date AND o.end_date = c.end_date AND o.season_ref IS DISTINCT FROM c.season_ref))
)
SELECT batch_id, competition_code, table_name, record_id, rule FROM violations
