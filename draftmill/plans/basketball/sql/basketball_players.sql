-- uses: basketball_matches
WITH listed AS (
    SELECT run_at, player, list(endpoint) AS lists FROM basketball_projections GROUP BY run_at, player
)
SELECT run_at, player, team,
       pts AS proj_pts, reb AS proj_reb, ast AS proj_ast, blk AS proj_blk, stl AS proj_stl,
       fga AS proj_fga, fgm AS proj_fgm, fg_pct AS proj_fg_pct,
       fta AS proj_fta, ftm AS proj_ftm, ft_pct AS proj_ft_pct,
       fg3m AS proj_3pm, tov AS proj_tov, gp AS proj_gp, mins AS proj_mins,
       CAST(list_contains(lists, 'pg') AS INTEGER) AS pos_pg,
       CAST(list_contains(lists, 'sg') AS INTEGER) AS pos_sg,
       CAST(list_contains(lists, 'sf') AS INTEGER) AS pos_sf,
       CAST(list_contains(lists, 'pf') AS INTEGER) AS pos_pf,
       CAST(list_contains(lists, 'c') AS INTEGER) AS pos_c,
       CAST(list_contains(lists, 'g') AS INTEGER) AS pos_g,
       CAST(list_contains(lists, 'f') AS INTEGER) AS pos_f,
       score AS proj_fantasy_pts
FROM basketball_matches JOIN listed USING (run_at, player)
