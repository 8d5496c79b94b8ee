-- uses: basketball_position_ranks, basketball_benchmarks
WITH pools AS (
    SELECT b.run_at, b.pos, b.proj_benchmark_pts,
           count(m.proj_fantasy_pts) AS pool_size,
           count(*) FILTER (m.proj_fantasy_pts > b.proj_benchmark_pts) AS above_count,
           sum(greatest(m.proj_fantasy_pts - b.proj_benchmark_pts, 0)) AS surplus_pts
    FROM basketball_benchmarks b JOIN basketball_position_ranks m ON m.run_at = b.run_at AND m.pool = b.pos
    GROUP BY ALL
)
SELECT *, lag(run_at) OVER runs AS previous_run_at,
       proj_benchmark_pts - lag(proj_benchmark_pts) OVER runs AS level_change
FROM pools
WINDOW runs AS (PARTITION BY pos ORDER BY run_at)
