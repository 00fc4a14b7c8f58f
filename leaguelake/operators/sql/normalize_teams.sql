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
  SELECT response_id, batch_id, competition_code, seq, page, json_extract(doc, '$.teams[*]') AS items
  FROM counted
  WHERE endpoint = 'teams' AND usable AND json_type(doc, '$.teams') = 'ARRAY'
), elements AS (
  SELECT response_id, batch_id, competition_code, seq, page, u.e, CAST(u.pos - 1 AS INTEGER) AS position
  FROM lists, unnest(items) WITH ORDINALITY AS u(e, pos)
)
SELECT response_id, batch_id, competition_code, seq, position,
       CAST(json_extract(e, '$.id')::VARCHAR AS BIGINT) AS id, json_extract_string(e, '$.name') AS name,
       json_extract_string(e, '$.shortName') AS short_name, json_extract_string(e, '$.tla') AS tla, json_extract_string(e, '$.crest') AS crest_url
FROM elements
WHERE (json_type(e, '$.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(e, '$.id')::VARCHAR AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807) AND (json_type(e, '$.name') IS NOT NULL AND json_type(e, '$.name') <> 'NULL')
