WITH projected AS (
    SELECT run_at, player_name, count(DISTINCT row_id) AS found, first(player_team_id ORDER BY row_id) AS team
    FROM football_projections
    GROUP BY run_at, player_name
), ranked AS (
    SELECT run_at, player_name, count(DISTINCT row_id) AS found, first(player_team_id ORDER BY row_id) AS team,
           first(player_id ORDER BY row_id) AS player_id, first(ppr_projs ORDER BY row_id) AS ppr_projs
    FROM football_rankings
    GROUP BY run_at, player_name
)
SELECT run_at, player_name,
       CASE WHEN r.found IS NULL THEN 'projections_only'
            WHEN p.found IS NULL THEN 'rankings_only'
            ELSE 'both' END AS status,
       coalesce(p.found, 0) AS projection_rows, coalesce(r.found, 0) AS ranking_rows,
       p.team AS projection_team, r.team AS ranking_team, player_id, ppr_projs, p.team = r.team AS same_team
FROM projected p FULL JOIN ranked r USING (run_at, player_name)
WHERE player_name IS NOT NULL
  AND run_at IN (SELECT run_at FROM football_projections INTERSECT SELECT run_at FROM football_rankings)
