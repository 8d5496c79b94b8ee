-- uses: basketball_matches
SELECT DISTINCT row_id AS projection_row_id, stats_row_id, run_at, player, team, score AS proj_fantasy_pts,
       greatest(arrived_at, stats_arrived_at) AS ready_at
FROM basketball_matches
