-- uses: first_listings
WITH figures AS (
    SELECT run_at, player, unnest(range(9)) AS category,
           unnest([pts, reb, ast, stl, blk, fg3m, fg_pct, ft_pct, -tov]) AS figure
    FROM first_listings
), scores AS (
    SELECT *,
           CASE WHEN figure IS NULL OR min(figure) OVER peers = max(figure) OVER peers THEN 0
                ELSE (figure - avg(figure) OVER peers) / stddev_pop(figure) OVER peers END AS score
    FROM figures
    WINDOW peers AS (PARTITION BY run_at, category)
)
SELECT run_at, player,
       z[1] AS z_pts, z[2] AS z_reb, z[3] AS z_ast, z[4] AS z_stl, z[5] AS z_blk, z[6] AS z_fg3m,
       z[7] AS z_fg_pct, z[8] AS z_ft_pct, z[9] AS z_tov, list_sum(z) AS total_z
FROM (SELECT run_at, player, list(score ORDER BY category) AS z FROM scores GROUP BY run_at, player)
