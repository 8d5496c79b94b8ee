-- uses: roster_entries, waiver_wire_best, best_starting_lineups
WITH options AS (
    SELECT *,
           unnest(CASE pos WHEN 'QB' THEN ['QB'] WHEN 'TE' THEN ['TE', 'FLEX']
                           ELSE [pos || '1', pos || '2', 'FLEX'] END) AS slot
    FROM (SELECT DISTINCT run_at, league_id, fantasy_team_name FROM roster_entries)
    JOIN waiver_wire_best USING (run_at, league_id)
)
SELECT run_at, league_id, fantasy_team_name, o.player_id, o.player_name, o.pos, slot,
       s.player_name AS benched_player, round(o.ppr_projs - coalesce(s.ppr_projs, 0), 6) AS ppr_gain
FROM options o LEFT JOIN best_starting_lineups s USING (run_at, league_id, fantasy_team_name, slot)
WHERE ppr_gain > 0
QUALIFY row_number() OVER (
    PARTITION BY run_at, league_id, fantasy_team_name ORDER BY ppr_gain DESC, o.player_id, slot
) = 1
