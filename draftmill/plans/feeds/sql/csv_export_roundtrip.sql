SELECT run_at, row_number() OVER (PARTITION BY run_at ORDER BY row_id) - 1 AS row_idx, row_id, league_id,
       nullif(fantasy_team_name, '') AS fantasy_team_name,
       nullif(owner_name, '') AS owner_name,
       nullif(player_name, '') AS player_name
FROM league_rosters
