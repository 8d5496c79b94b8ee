-- uses: basketball_players, basketball_history, basketball_benchmarks
WITH totals AS (
    SELECT projection_date, player, sum(proj_fantasy_pts) AS points
    FROM basketball_history
    GROUP BY projection_date, player
), changes AS (
    SELECT t.projection_date, t.player,
           list(CASE WHEN t.projection_date - days IN (SELECT projection_date FROM totals)
                     THEN coalesce(t.points, 0) - coalesce(e.points, 0) ELSE 0 END ORDER BY days) AS points
    FROM (SELECT *, unnest([1, 5, 10]) AS days FROM totals) t
    LEFT JOIN totals e ON e.player = t.player AND e.projection_date = t.projection_date - days
    GROUP BY t.projection_date, t.player
), closing AS (
    SELECT CAST(run_at AS DATE) AS projection_date, max(run_at) AS run_at FROM basketball_projections GROUP BY 1
), levels AS (
    SELECT run_at, map(list(pos), list(proj_benchmark_pts)) AS level FROM basketball_benchmarks GROUP BY 1
)
SELECT projection_date, player, team, pos_pg, pos_sg, pos_sf, pos_pf, pos_c, pos_g, pos_f, proj_fantasy_pts,
       CASE WHEN pos_pg = 1 THEN level['PG'] END AS pg_benchmark_pts,
       CASE WHEN pos_sg = 1 THEN level['SG'] END AS sg_benchmark_pts,
       CASE WHEN pos_sf = 1 THEN level['SF'] END AS sf_benchmark_pts,
       CASE WHEN pos_pf = 1 THEN level['PF'] END AS pf_benchmark_pts,
       CASE WHEN pos_c = 1 THEN level['C'] END AS c_benchmark_pts,
       CASE WHEN pos_g = 1 THEN level['G'] END AS g_benchmark_pts,
       CASE WHEN pos_f = 1 THEN level['F'] END AS f_benchmark_pts,
       level['ALL'] AS all_pos_benchmark_pts,
       proj_fantasy_pts - pg_benchmark_pts AS value_over_pg,
       proj_fantasy_pts - sg_benchmark_pts AS value_over_sg,
       proj_fantasy_pts - sf_benchmark_pts AS value_over_sf,
       proj_fantasy_pts - pf_benchmark_pts AS value_over_pf,
       proj_fantasy_pts - c_benchmark_pts AS value_over_c,
       proj_fantasy_pts - g_benchmark_pts AS value_over_g,
       proj_fantasy_pts - f_benchmark_pts AS value_over_f,
       proj_fantasy_pts - all_pos_benchmark_pts AS value_over_all_pos,
       points[1] AS one_day_projection_delta,
       points[2] AS five_day_projection_delta,
       points[3] AS ten_day_projection_delta
FROM basketball_players
JOIN closing USING (run_at)
JOIN levels USING (run_at)
JOIN changes USING (projection_date, player)
WHERE level['ALL'] IS NOT NULL
