-- Rules are written out table by table, parents first; clean matches are what remains.
WITH c AS (SELECT DISTINCT * FROM competitions), s AS (SELECT DISTINCT * FROM seasons),
t AS (SELECT DISTINCT * FROM teams), m AS (SELECT DISTINCT * FROM matches),
clean_c AS (
  SELECT id FROM c
  WHERE id IS NOT NULL AND code IS NOT NULL AND length(code) <= 10 AND coalesce(length(name), 0) <= 100
    AND (SELECT count(*) FROM c AS o WHERE o.id = c.id) = 1 AND (SELECT count(*) FROM c AS o WHERE o.code = c.code) = 1
), clean_s AS (
  SELECT id FROM s
  WHERE competition_id IN (FROM clean_c) AND coalesce(end_date >= start_date, TRUE) AND coalesce(current_matchday, 1) > 0
    AND (SELECT count(*) FROM s AS o WHERE o.id = s.id) = 1
    AND (SELECT count(*) FROM s AS o WHERE o.competition_id = s.competition_id AND o.start_date = s.start_date AND o.end_date = s.end_date) <= 1
), clean_t AS (
  SELECT id FROM t
  WHERE name IS NOT NULL AND length(name) <= 150 AND coalesce(length(short_name), 0) <= 100 AND coalesce(length(tla), 0) <= 10
    AND (SELECT count(*) FROM t AS o WHERE o.id = t.id) = 1
)
SELECT * FROM m
WHERE season_id IN (FROM clean_s) AND home_team_id IN (FROM clean_t) AND away_team_id IN (FROM clean_t)
  AND home_team_id <> away_team_id AND coalesce(matchday, 1) > 0 AND coalesce(home_goals, 0) >= 0 AND coalesce(away_goals, 0) >= 0
  AND coalesce(winner, 'DRAW') IN ('HOME_TEAM', 'AWAY_TEAM', 'DRAW')
  AND status IN ('SCHEDULED', 'TIMED', 'IN_PLAY', 'PAUSED', 'EXTRA_TIME', 'PENALTY_SHOOTOUT', 'FINISHED', 'SUSPENDED', 'POSTPONED', 'CANCELLED', 'AWARDED')
  AND id IN (SELECT id FROM m GROUP BY id HAVING count(*) = 1)
