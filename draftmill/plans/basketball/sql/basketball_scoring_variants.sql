-- uses: basketball_players
WITH variants AS (
    SELECT run_at, player, proj_fantasy_pts,
           unnest(['standard', 'no_pts', 'no_3pm', 'no_reb', 'no_ast', 'no_stl', 'no_blk', 'no_tov'])
               AS scoring,
           unnest([0, proj_pts, proj_3pm, proj_reb, 2 * proj_ast, 4 * proj_stl, 4 * proj_blk, -2 * proj_tov])
               AS left_out
    FROM basketball_players
    WHERE proj_fantasy_pts IS NOT NULL
), ranked AS (
    SELECT run_at, scoring, player, round(max(proj_fantasy_pts - left_out), 6) AS score,
           dense_rank() OVER (PARTITION BY run_at, scoring ORDER BY score DESC) AS score_rank
    FROM variants
    GROUP BY run_at, scoring, player
)
SELECT *, score - max(score) FILTER (score_rank = 51) OVER (PARTITION BY run_at, scoring) AS value_over_level
FROM ranked
