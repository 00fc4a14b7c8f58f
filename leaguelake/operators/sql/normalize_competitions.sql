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
)
SELECT response_id, batch_id, competition_code, seq,
       CAST(json_extract(doc, '$.id')::VARCHAR AS BIGINT) AS id, json_extract_string(doc, '$.code') AS code, json_extract_string(doc, '$.name') AS name
FROM counted
WHERE endpoint = 'competition' AND usable
  AND (json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(doc, '$.id')::VARCHAR AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807) AND (json_type(doc, '$.code') IS NOT NULL AND json_type(doc, '$.code') <> 'NULL') AND (json_type(doc, '$.name') IS NOT NULL AND json_type(doc, '$.name') <> 'NULL')
