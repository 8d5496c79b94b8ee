WITH cells AS (
    SELECT 'basketball_projections' AS table_name, run_at, column_name, missing
    FROM (SELECT run_at, COLUMNS(* EXCLUDE (run_at)) IS NULL FROM basketball_projections)
    UNPIVOT (missing FOR column_name
             IN (player, pts, reb, ast, blk, stl, fg_pct, ft_pct, fg3m, tov))
    UNION ALL
    SELECT 'basketball_stats' AS table_name, run_at, column_name, missing
    FROM (SELECT run_at, COLUMNS(* EXCLUDE (run_at)) IS NULL FROM basketball_stats)
    UNPIVOT (missing FOR column_name
             IN (player, fga, fta))
    UNION ALL
    SELECT 'football_rankings' AS table_name, run_at, column_name, missing
    FROM (SELECT run_at, COLUMNS(* EXCLUDE (run_at)) IS NULL FROM football_rankings)
    UNPIVOT (missing FOR column_name
             IN (player_id, player_name, player_position_id, player_owned_avg,
                 ppr_projs, half_ppr_projs))
    UNION ALL
    SELECT 'league_rosters' AS table_name, run_at, column_name, missing
    FROM (SELECT run_at, COLUMNS(* EXCLUDE (run_at)) IS NULL FROM league_rosters)
    UNPIVOT (missing FOR column_name
             IN (fantasy_team_name, player_name))
)
SELECT table_name, run_at, column_name, count(*) AS row_count, count(*) FILTER (missing) AS null_count,
       NOT bool_or(missing) AS passed
FROM cells
GROUP BY ALL
