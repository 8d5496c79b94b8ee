-- uses: football_players
WITH members AS (
    SELECT pos AS pool, * FROM football_players WHERE pos <> 'FLEX'
    UNION ALL
    SELECT 'FLEX', * FROM football_players WHERE pos IN ('RB', 'WR', 'TE')
)
SELECT run_at, pool, player_id, player_name, ppr_projs_ros, half_ppr_projs_ros,
       dense_rank() OVER (peers ORDER BY ppr_projs_ros DESC NULLS FIRST) AS ppr_rank,
       dense_rank() OVER (peers ORDER BY half_ppr_projs_ros DESC NULLS FIRST) AS half_ppr_rank,
       half_ppr_rank - ppr_rank AS rank_shift
FROM members
WINDOW peers AS (PARTITION BY run_at, pool)
