WITH results AS (
{{team_match_results}}
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY season_id, team_id, team_name
                               ORDER BY match_date DESC, match_id DESC, venue ASC) AS recency
  FROM results
)
SELECT competition_id, competition_code, season_id, season, team_id, team_name,
       string_agg(left(result, 1), '' ORDER BY recency DESC) AS form,
       CAST(sum(points) AS BIGINT) AS form_points
FROM ranked
WHERE recency <= 5
GROUP BY competition_id, competition_code, season_id, season, team_id, team_name
