-- uses: football_position_ranks
WITH cutoffs AS (
    SELECT run_at, league_id, unnest(['QB', 'RB', 'WR', 'TE', 'FLEX']) AS pos,
           count(DISTINCT fantasy_team_name) AS team_count,
           unnest([1, 2, 2, 1, 5]) * count(DISTINCT fantasy_team_name) + 1 AS cutoff
    FROM league_rosters
    GROUP BY run_at, league_id
)
SELECT *,
       (SELECT max(ppr_projs_ros) FROM football_position_ranks r
        WHERE r.run_at = c.run_at AND r.pool = c.pos AND r.ppr_rank = c.cutoff) AS ppr_level
FROM cutoffs c
