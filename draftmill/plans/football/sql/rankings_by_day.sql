-- The first ranking row of each player id in the latest run of each day that holds the id.
SELECT *, player_position_id AS pos, CAST(run_at AS DATE) AS projection_date
FROM football_rankings
WHERE player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id, projection_date ORDER BY run_at DESC, row_id) = 1
