-- uses: basketball_players
WITH members AS (
    SELECT DISTINCT run_at, upper(flag[5:]) AS pool, player, proj_fantasy_pts
    FROM (SELECT *, 1 AS pos_all FROM basketball_players)
    UNPIVOT (is_member FOR flag IN (pos_pg, pos_sg, pos_sf, pos_pf, pos_c, pos_g, pos_f, pos_all))
    WHERE is_member = 1
), ranked AS (
    SELECT *,
           dense_rank() OVER (PARTITION BY run_at, pool ORDER BY proj_fantasy_pts DESC NULLS FIRST) AS pool_rank
    FROM members
)
SELECT r.*, CASE WHEN r.proj_fantasy_pts IS NOT NULL THEN n.proj_fantasy_pts END AS next_pts
FROM ranked r
LEFT JOIN (SELECT DISTINCT run_at, pool, pool_rank, proj_fantasy_pts FROM ranked) n
  ON n.run_at = r.run_at AND n.pool = r.pool AND n.pool_rank = r.pool_rank + 1
