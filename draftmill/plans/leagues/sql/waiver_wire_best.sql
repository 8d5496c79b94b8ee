-- uses: rankings_by_id
SELECT run_at, league_id, pos,
       CAST(row_number() OVER (
           PARTITION BY run_at, league_id, pos ORDER BY ppr_projs DESC, player_id
       ) AS INTEGER) AS place,
       player_id, player_name, ppr_projs
FROM (SELECT DISTINCT run_at, league_id FROM league_rosters)
JOIN rankings_by_id USING (run_at)
ANTI JOIN league_rosters USING (run_at, league_id, player_name)
WHERE player_name IS NOT NULL AND ppr_projs IS NOT NULL AND pos IN ('QB', 'RB', 'WR', 'TE')
QUALIFY place <= 5
