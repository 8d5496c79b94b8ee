WITH texts (table_name, run_at, endpoint, column_name, text) AS (
    SELECT 'basketball_projections', run_at, endpoint, unnest(['player', 'team']), unnest([player, team])
    FROM basketball_projections
    UNION ALL
    SELECT 'basketball_stats', run_at, 'stats',
           unnest(['rk', 'player', 'pos', 'age', 'tm']), unnest([rk, player, pos, age, tm])
    FROM basketball_stats
    UNION ALL
    SELECT 'football_projections', run_at, endpoint,
           unnest(['player_name', 'player_team_id']), unnest([player_name, player_team_id])
    FROM football_projections
    UNION ALL
    SELECT 'league_rosters', run_at, 'league', unnest(['fantasy_team_name', 'owner_name', 'player_name']),
           unnest([fantasy_team_name, owner_name, player_name])
    FROM league_rosters
)
SELECT table_name, run_at, endpoint, column_name, max_width AS width_limit,
       CAST(max(length(text)) AS INTEGER) AS max_length,
       count(*) FILTER (length(text) > max_width) AS too_long,
       too_long = 0 AS passed
FROM texts LEFT JOIN field_registry USING (endpoint, column_name)
GROUP BY table_name, run_at, endpoint, column_name, max_width
