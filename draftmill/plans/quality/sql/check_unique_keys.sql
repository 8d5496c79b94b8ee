WITH keyed (table_name, run_at, list_name, key_value, row_id) AS (
    SELECT 'basketball_projections', run_at, endpoint, player, row_id FROM basketball_projections
    UNION ALL
    SELECT 'basketball_stats', run_at, 'all', player, row_id FROM basketball_stats
    UNION ALL
    SELECT 'football_projections', run_at, 'all', player_name, row_id FROM football_projections
    UNION ALL
    SELECT 'football_rankings', run_at, 'all', CAST(player_id AS VARCHAR), row_id FROM football_rankings
)
SELECT table_name, run_at, list_name, key_value, count(*) AS row_count, count(DISTINCT row_id) AS source_rows
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
