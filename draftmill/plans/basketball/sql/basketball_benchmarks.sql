-- uses: basketball_position_ranks
SELECT DISTINCT run_at, pool AS pos, proj_fantasy_pts AS proj_benchmark_pts
FROM basketball_position_ranks
WHERE pool_rank = CASE pool WHEN 'ALL' THEN 51 ELSE 11 END
