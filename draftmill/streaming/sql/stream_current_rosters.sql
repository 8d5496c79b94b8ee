-- uses: league_rosters_feed
SELECT league_id, team_idx, slot_idx, doc_id, run_at, fantasy_team_name, owner_name, player_name
FROM league_rosters_feed
QUALIFY rank() OVER (PARTITION BY league_id ORDER BY run_at DESC, doc_id DESC) = 1
