-- The first ranking row of each run and player id.
SELECT *, player_position_id AS pos
FROM football_rankings
WHERE player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_at, player_id ORDER BY row_id) = 1
