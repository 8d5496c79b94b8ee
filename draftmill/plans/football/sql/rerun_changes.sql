-- uses: rankings_by_id
WITH reruns AS (
    SELECT run_at AS rerun, lag(run_at) OVER (PARTITION BY CAST(run_at AS DATE) ORDER BY run_at) AS earlier
    FROM (SELECT DISTINCT run_at FROM football_rankings)
    QUALIFY earlier IS NOT NULL
), compared AS (
    SELECT rerun, earlier, player_id, o.ppr_projs AS old_ppr, n.ppr_projs AS new_ppr,
           CASE WHEN o.row_id IS NULL THEN 'added' WHEN n.row_id IS NULL THEN 'removed' ELSE 'changed' END
               AS change_type,
           concat_ws(',',
               CASE WHEN o.player_team_id IS DISTINCT FROM n.player_team_id THEN 'player_team_id' END,
               CASE WHEN o.player_position_id IS DISTINCT FROM n.player_position_id THEN 'player_position_id' END,
               CASE WHEN o.ppr_projs IS DISTINCT FROM n.ppr_projs THEN 'ppr_projs' END,
               CASE WHEN o.half_ppr_projs IS DISTINCT FROM n.half_ppr_projs THEN 'half_ppr_projs' END
           ) AS differing
    FROM (SELECT * FROM reruns JOIN rankings_by_id ON run_at = earlier) o
    FULL JOIN (SELECT * FROM reruns JOIN rankings_by_id ON run_at = rerun) n USING (rerun, earlier, player_id)
)
SELECT rerun AS run_at, earlier AS previous_run_at, player_id, change_type,
       CASE WHEN change_type = 'changed' THEN differing END AS changed_columns, old_ppr, new_ppr
FROM compared
WHERE change_type <> 'changed' OR differing <> ''
