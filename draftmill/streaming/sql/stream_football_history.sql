-- uses: football_players
SELECT * EXCLUDE (run_at), CAST(run_at AS DATE) AS projection_date, run_at
FROM football_players
QUALIFY run_at = max(run_at) OVER (PARTITION BY player_id, projection_date)
