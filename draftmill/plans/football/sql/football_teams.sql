SELECT DISTINCT run_at, league_id, owner_name, fantasy_team_name FROM league_rosters
