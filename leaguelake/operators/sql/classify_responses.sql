WITH labelled AS (
  SELECT response_id, batch_id, competition_code, endpoint, attempt, seq, page, match_id,
         CASE WHEN http_status IS NULL THEN 'no_response'
              WHEN http_status >= 400 THEN 'http_error'
              WHEN body IS NULL OR NOT json_valid(body) THEN 'invalid_json'
              WHEN json_type(CASE WHEN json_valid(body) THEN body END) <> 'OBJECT' THEN 'not_object'
         END AS reason
  FROM landed_responses
)
SELECT response_id, batch_id, competition_code, endpoint, attempt, seq, reason,
       seq < max(seq) OVER (PARTITION BY batch_id, competition_code, endpoint, page, match_id, attempt) AS superseded
FROM labelled
