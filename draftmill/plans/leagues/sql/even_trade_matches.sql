-- uses: startable_entries
SELECT run_at, league_id, e.fantasy_team_name, e.player_name, e.pos,
       p.fantasy_team_name AS partner_team, p.player_name AS partner_player, p.pos AS partner_pos,
       round(abs(e.ppr_projs - p.ppr_projs), 6) AS ppr_gap
FROM startable_entries e JOIN startable_entries p USING (run_at, league_id)
WHERE p.fantasy_team_name <> e.fantasy_team_name AND p.pos <> e.pos
QUALIFY row_number() OVER (
    PARTITION BY run_at, league_id, e.fantasy_team_name, e.player_name
    ORDER BY ppr_gap, partner_player, partner_team
) = 1
