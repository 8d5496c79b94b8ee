-- uses: football_players, football_history, football_benchmarks
WITH totals AS (
    SELECT projection_date, player_id, sum(ppr_projs_ros) AS ppr,
           sum(half_ppr_projs_ros) AS half
    FROM football_history
    GROUP BY projection_date, player_id
), changes AS (
    SELECT t.projection_date, t.player_id,
           list(CASE WHEN t.projection_date - days IN (SELECT projection_date FROM totals)
                     THEN coalesce(t.ppr, 0) - coalesce(e.ppr, 0) ELSE 0 END ORDER BY days) AS ppr,
           list(CASE WHEN t.projection_date - days IN (SELECT projection_date FROM totals)
                     THEN coalesce(t.half, 0) - coalesce(e.half, 0) ELSE 0 END ORDER BY days) AS half
    FROM (SELECT *, unnest([1, 3, 5, 10]) AS days FROM totals) t
    LEFT JOIN totals e ON e.player_id = t.player_id AND e.projection_date = t.projection_date - days
    GROUP BY t.projection_date, t.player_id
), closing AS (
    SELECT CAST(run_at AS DATE) AS projection_date, max(run_at) AS run_at FROM football_rankings GROUP BY 1
)
SELECT projection_date, player_id, player_name, team, p.pos,
       ppr_projs_ros,
       ppr_projs_ros - own.ppr_benchmark_ros AS ppr_vor,
       ppr_projs_ros - flex.ppr_benchmark_ros AS ppr_voflex,
       half_ppr_projs_ros,
       half_ppr_projs_ros - own.half_ppr_benchmark_ros AS half_ppr_vor,
       half_ppr_projs_ros - flex.half_ppr_benchmark_ros AS half_ppr_voflex,
       player_owned_avg, pos_rank, player_ecr_delta, rank_ecr, rank_min, rank_max, rank_ave, rank_std,
       ppr[1] AS ppr_one_day_projection_delta,
       ppr[2] AS ppr_three_day_projection_delta,
       ppr[3] AS ppr_five_day_projection_delta,
       ppr[4] AS ppr_ten_day_projection_delta,
       half[1] AS half_ppr_one_day_projection_delta,
       half[2] AS half_ppr_three_day_projection_delta,
       half[3] AS half_ppr_five_day_projection_delta,
       half[4] AS half_ppr_ten_day_projection_delta
FROM football_players p
JOIN closing USING (run_at)
LEFT JOIN changes USING (projection_date, player_id)
JOIN football_benchmarks flex ON flex.run_at = p.run_at AND flex.pos = 'FLEX'
LEFT JOIN football_benchmarks own ON own.run_at = p.run_at AND own.pos = p.pos
