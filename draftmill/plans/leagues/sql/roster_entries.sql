-- The distinct combinations of run, league, named team and named player.
SELECT DISTINCT run_at, league_id, fantasy_team_name, player_name
FROM league_rosters
WHERE fantasy_team_name IS NOT NULL AND player_name IS NOT NULL
