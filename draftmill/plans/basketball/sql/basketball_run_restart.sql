-- uses: basketball_players, basketball_history, basketball_benchmarks, basketball_valuations
WITH last_run AS (
    SELECT max(run_at) AS run_at, CAST(max(run_at) AS DATE) AS today FROM basketball_projections
), points (model, projection_date, pts) AS (
    SELECT 'history', projection_date, proj_fantasy_pts FROM basketball_history
    UNION ALL
    SELECT 'players', today, proj_fantasy_pts FROM basketball_players JOIN last_run USING (run_at)
    UNION ALL
    SELECT 'benchmarks', today, proj_benchmark_pts FROM basketball_benchmarks JOIN last_run USING (run_at)
    UNION ALL
    SELECT 'valuations', (SELECT today FROM last_run), value_over_all_pos FROM basketball_valuations
)
SELECT model, projection_date, count(*) AS row_count, sum(pts) AS total_pts FROM points GROUP BY ALL
