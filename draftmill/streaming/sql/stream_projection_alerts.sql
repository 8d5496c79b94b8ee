WITH observations AS (
    SELECT player_id, run_at, arg_min(ppr_projs, row_id) AS ppr_projs
    FROM football_rankings
    WHERE player_id IS NOT NULL AND ppr_projs IS NOT NULL
    GROUP BY player_id, run_at
)
SELECT o.player_id, o.run_at, p.run_at AS previous_run_at, p.ppr_projs AS previous_ppr, o.ppr_projs,
       round(100 * (o.ppr_projs - p.ppr_projs) / p.ppr_projs, 6) AS change_pct
FROM observations o ASOF JOIN observations p ON p.player_id = o.player_id AND o.run_at > p.run_at
WHERE p.ppr_projs > 0 AND abs(change_pct) >= 10
