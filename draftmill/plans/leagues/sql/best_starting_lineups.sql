-- uses: startable_entries
WITH placed AS (
    SELECT *, row_number() OVER (
               PARTITION BY run_at, league_id, fantasy_team_name, pos ORDER BY ppr_projs DESC, player_name
           ) AS place
    FROM startable_entries
)
SELECT run_at, league_id, fantasy_team_name,
       CASE WHEN pos IN ('QB', 'TE') AND place = 1 THEN pos
            WHEN pos IN ('RB', 'WR') AND place <= 2 THEN pos || place
            WHEN pos <> 'QB' THEN 'FLEX' END AS slot,
       player_name, pos, ppr_projs
FROM placed
WHERE slot IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY run_at, league_id, fantasy_team_name, slot ORDER BY ppr_projs DESC, player_name
) = 1
