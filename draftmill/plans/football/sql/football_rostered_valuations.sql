-- uses: football_valuations
WITH holders AS (
    SELECT DISTINCT league_id, fantasy_team_name, owner_name, player_name
    FROM league_rosters
    WHERE run_at = (SELECT max(run_at) FROM football_rankings)
)
SELECT player_id, player_name, team, pos, league_id, fantasy_team_name, owner_name,
       ppr_projs_ros, ppr_vor, ppr_voflex, half_ppr_projs_ros, half_ppr_vor, half_ppr_voflex
FROM football_valuations LEFT JOIN holders USING (player_name)
