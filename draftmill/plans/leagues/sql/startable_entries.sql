-- The roster entries that have a projection and a lineup position.
-- uses: roster_entries, rankings_by_name
SELECT run_at, league_id, fantasy_team_name, player_name, pos, ppr_projs
FROM roster_entries JOIN rankings_by_name USING (run_at, player_name)
WHERE ppr_projs IS NOT NULL AND pos IN ('QB', 'RB', 'WR', 'TE')
