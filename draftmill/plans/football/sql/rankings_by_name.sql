-- The first ranking row of each run and player name.
SELECT *, player_position_id AS pos
FROM football_rankings
WHERE player_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_at, player_name ORDER BY row_id) = 1
