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
SELECT response_id, batch_id, competition_code,
       CAST(json_extract(doc, '$.currentSeason.id')::VARCHAR AS BIGINT) AS id,
       CAST(json_extract(doc, '$.id')::VARCHAR AS BIGINT) AS competition_id,
       CAST(json_extract_string(doc, '$.currentSeason.startDate') AS DATE) AS start_date,
       CAST(json_extract_string(doc, '$.currentSeason.endDate') AS DATE) AS end_date,
       CASE WHEN (json_type(doc, '$.currentSeason.currentMatchday') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(doc, '$.currentSeason.currentMatchday')::VARCHAR AS HUGEINT) BETWEEN -2147483648 AND 2147483647) THEN CAST(json_extract(doc, '$.currentSeason.currentMatchday')::VARCHAR AS INTEGER) END AS current_matchday
FROM counted
WHERE endpoint = 'competition' AND usable
  AND (json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(doc, '$.id')::VARCHAR AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807) AND (json_type(doc, '$.currentSeason.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(doc, '$.currentSeason.id')::VARCHAR AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807)
  AND (json_type(doc, '$.currentSeason.startDate') = 'VARCHAR' AND regexp_full_match(json_extract_string(doc, '$.currentSeason.startDate'), '\d{4}-\d{2}-\d{2}') AND TRY_CAST(json_extract_string(doc, '$.currentSeason.startDate') AS DATE) IS NOT NULL) AND (json_type(doc, '$.currentSeason.endDate') = 'VARCHAR' AND regexp_full_match(json_extract_string(doc, '$.currentSeason.endDate'), '\d{4}-\d{2}-\d{2}') AND TRY_CAST(json_extract_string(doc, '$.currentSeason.endDate') AS DATE) IS NOT NULL)
  AND NOT ((json_type(doc, '$.currentSeason.currentMatchday') IS NOT NULL AND json_type(doc, '$.currentSeason.currentMatchday') <> 'NULL') AND NOT (json_type(doc, '$.currentSeason.currentMatchday') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(doc, '$.currentSeason.currentMatchday')::VARCHAR AS HUGEINT) BETWEEN -2147483648 AND 2147483647))
