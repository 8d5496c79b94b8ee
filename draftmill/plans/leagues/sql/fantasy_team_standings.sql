-- uses: roster_entries, rankings_by_name, football_benchmarks
SELECT run_at, league_id, fantasy_team_name, count(*) AS players, count(ppr_projs) AS ranked_players,
       round(coalesce(sum(ppr_projs), 0), 6) AS total_ppr,
       round(coalesce(sum(ppr_projs - ppr_benchmark_ros), 0), 6) AS total_vor,
       rank() OVER (PARTITION BY run_at, league_id ORDER BY total_ppr DESC) AS standing
FROM roster_entries
LEFT JOIN rankings_by_name USING (run_at, player_name)
LEFT JOIN football_benchmarks USING (run_at, pos)
GROUP BY run_at, league_id, fantasy_team_name
