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
         http_status IS NOT NULL AND http_status < 400 AND doc IS NOT NULL AND json_type(doc) = 'OBJECT' AS usable
  FROM fetched
), lists AS (
  SELECT response_id, batch_id, competition_code, seq, page, json_extract(doc, '$.matches[*]') AS items
  FROM counted
  WHERE endpoint = 'matches' AND usable AND json_type(doc, '$.matches') = 'ARRAY'
), elements AS (
  SELECT response_id, batch_id, competition_code, seq, page, u.e, CAST(u.pos - 1 AS INTEGER) AS position
  FROM lists, unnest(items) WITH ORDINALITY AS u(e, pos)
), parsed AS (
  SELECT *,
         json_type(e, '$.status') IS NOT NULL AS has_status,
         coalesce(json_type(e, '$.status') = 'VARCHAR' AND json_extract_string(e, '$.status') IN ('SCHEDULED', 'TIMED', 'IN_PLAY', 'PAUSED', 'EXTRA_TIME', 'PENALTY_SHOOTOUT', 'FINISHED', 'SUSPENDED', 'POSTPONED', 'CANCELLED', 'AWARDED'), false) AS status_valid,
         CASE WHEN json_type(e, '$.utcDate') = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$.utcDate'), '(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(regexp_extract(json_extract_string(e, '$.utcDate'), '(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?', 1) || 'T' || regexp_extract(json_extract_string(e, '$.utcDate'), '(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?', 2) || ':' || regexp_extract(json_extract_string(e, '$.utcDate'), '(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?', 3) || ':' || coalesce(nullif(regexp_extract(json_extract_string(e, '$.utcDate'), '(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?', 4), ''), '00') || regexp_extract(json_extract_string(e, '$.utcDate'), '(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?', 5) || CASE WHEN regexp_extract(json_extract_string(e, '$.utcDate'), '(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?', 6) IN ('', 'Z') THEN '+00:00' ELSE regexp_extract(json_extract_string(e, '$.utcDate'), '(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?', 6) END AS TIMESTAMPTZ) END AS kickoff,
         (json_type(e, '$.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(e, '$.id')::VARCHAR AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807) AS id_ok
  FROM elements
), checked AS (
  SELECT *,
         id_ok AND (json_type(e, '$.season.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(e, '$.season.id')::VARCHAR AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807) AND kickoff IS NOT NULL
           AND (json_type(e, '$.homeTeam.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(e, '$.homeTeam.id')::VARCHAR AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807) AND (json_type(e, '$.awayTeam.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(e, '$.awayTeam.id')::VARCHAR AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807)
           AND NOT ((json_type(e, '$.matchday') IS NOT NULL AND json_type(e, '$.matchday') <> 'NULL') AND NOT (json_type(e, '$.matchday') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(e, '$.matchday')::VARCHAR AS HUGEINT) BETWEEN -2147483648 AND 2147483647))
           AND NOT ((json_type(e, '$.score.fullTime.home') IS NOT NULL AND json_type(e, '$.score.fullTime.home') <> 'NULL') AND NOT (json_type(e, '$.score.fullTime.home') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(e, '$.score.fullTime.home')::VARCHAR AS HUGEINT) BETWEEN -2147483648 AND 2147483647))
           AND NOT ((json_type(e, '$.score.fullTime.away') IS NOT NULL AND json_type(e, '$.score.fullTime.away') <> 'NULL') AND NOT (json_type(e, '$.score.fullTime.away') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(e, '$.score.fullTime.away')::VARCHAR AS HUGEINT) BETWEEN -2147483648 AND 2147483647)) AS complete
  FROM parsed
)
SELECT response_id, batch_id, competition_code, page, position,
       CASE WHEN id_ok THEN CAST(json_extract(e, '$.id')::VARCHAR AS BIGINT) END AS match_id,
       json_extract_string(e, '$.status') AS status
FROM checked
WHERE has_status AND NOT status_valid
