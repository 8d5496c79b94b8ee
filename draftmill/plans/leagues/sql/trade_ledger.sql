-- uses: roster_entries, rankings_by_name, football_benchmarks
WITH steps AS (
    SELECT run_at, lag(run_at) OVER (PARTITION BY league_id ORDER BY run_at) AS previous_run_at, league_id
    FROM (SELECT DISTINCT run_at, league_id FROM league_rosters)
), sole AS (
    FROM roster_entries QUALIFY count(*) OVER (PARTITION BY run_at, league_id, player_name) = 1
), worth AS (
    SELECT run_at, player_name, ppr_projs - ppr_benchmark_ros AS points
    FROM rankings_by_name JOIN football_benchmarks USING (run_at, pos)
), passes AS (
    SELECT s.run_at, s.league_id, e.fantasy_team_name AS giver, l.fantasy_team_name AS taker,
           list(l.player_name ORDER BY l.player_name) AS players,
           coalesce(sum(t.points), 0) AS points_then, coalesce(sum(n.points), 0) AS points_now
    FROM steps s
    JOIN sole l ON l.league_id = s.league_id AND l.run_at = s.run_at
    JOIN sole e ON e.league_id = s.league_id AND e.run_at = s.previous_run_at AND e.player_name = l.player_name
    LEFT JOIN worth t ON t.player_name = l.player_name AND t.run_at = s.run_at
    LEFT JOIN (FROM worth WHERE run_at = (SELECT max(run_at) FROM football_rankings)) n ON n.player_name = l.player_name
    WHERE e.fantasy_team_name <> l.fantasy_team_name
    GROUP BY ALL
)
SELECT a.run_at, a.league_id, a.taker AS fantasy_team_name, a.giver AS partner_team,
       a.players AS received, b.players AS sent,
       round(a.points_then - b.points_then, 6) AS gain_then, round(a.points_now - b.points_now, 6) AS gain_now
FROM passes a
JOIN passes b ON (b.run_at, b.league_id, b.giver, b.taker) = (a.run_at, a.league_id, a.taker, a.giver)
