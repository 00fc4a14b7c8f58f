SELECT 'status' AS column_name, status AS value, count(*) AS rows
FROM matches
WHERE status IS NOT NULL AND status NOT IN ('SCHEDULED', 'TIMED', 'IN_PLAY', 'PAUSED', 'FINISHED', 'SUSPENDED', 'POSTPONED', 'CANCELLED', 'AWARDED')
GROUP BY status
UNION ALL
SELECT 'winner' AS column_name, winner AS value, count(*) AS rows
FROM matches
WHERE winner IS NOT NULL AND winner NOT IN ('HOME_TEAM', 'AWAY_TEAM', 'DRAW')
GROUP BY winner
