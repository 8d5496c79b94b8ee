-- uses: first_listings
SELECT run_at, player, team, row_number() OVER chart AS depth,
       mins / nullif(sum(mins) OVER club, 0) AS mins_share,
       pts / nullif(sum(pts) OVER club, 0) AS pts_share,
       coalesce(sum(mins) OVER (chart ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS mins_ahead
FROM first_listings
WHERE team IS NOT NULL
WINDOW club AS (PARTITION BY run_at, team),
       chart AS (PARTITION BY run_at, team ORDER BY mins DESC NULLS LAST, player)
