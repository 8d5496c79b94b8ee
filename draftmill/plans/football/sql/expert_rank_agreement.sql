-- uses: rankings_by_id
WITH ranked AS (
    SELECT run_at, pos,
           (rank() OVER experts + count(*) OVER experts) / 2 AS by_experts,
           (rank() OVER points + count(*) OVER points) / 2 AS by_points
    FROM rankings_by_id
    WHERE pos IS NOT NULL AND rank_ecr IS NOT NULL AND ppr_projs IS NOT NULL
    WINDOW experts AS (PARTITION BY run_at, pos ORDER BY rank_ecr),
           points AS (PARTITION BY run_at, pos ORDER BY ppr_projs DESC)
)
SELECT run_at, pos, count(*) AS players,
       CASE WHEN count(DISTINCT by_experts) > 1 AND count(DISTINCT by_points) > 1
            THEN corr(by_experts, by_points) END AS rank_correlation,
       avg(abs(by_experts - by_points)) AS mean_rank_gap,
       max(abs(by_experts - by_points)) AS max_rank_gap
FROM ranked
GROUP BY run_at, pos
