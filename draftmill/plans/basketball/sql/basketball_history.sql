-- uses: basketball_players
SELECT DISTINCT * EXCLUDE (run_at), CAST(run_at AS DATE) AS projection_date
FROM basketball_players
QUALIFY run_at = max(run_at) OVER (PARTITION BY player, CAST(run_at AS DATE))
