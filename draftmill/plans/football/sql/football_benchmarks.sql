-- uses: football_position_ranks
WITH cutoffs (pool, ppr_place, half_ppr_place) AS (
    VALUES ('QB', 11, 13), ('RB', 21, 25), ('WR', 21, 13), ('TE', 11, 13), ('FLEX', 51, 41)
)
SELECT run_at, pool AS pos,
       max(ppr_projs_ros) FILTER (ppr_rank = ppr_place) AS ppr_benchmark_ros,
       max(half_ppr_projs_ros) FILTER (half_ppr_rank = half_ppr_place) AS half_ppr_benchmark_ros
FROM football_position_ranks JOIN cutoffs USING (pool)
GROUP BY run_at, pool
HAVING ppr_benchmark_ros IS NOT NULL AND half_ppr_benchmark_ros IS NOT NULL
