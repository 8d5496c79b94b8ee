-- uses: roster_entries
WITH steps AS (
    SELECT run_at, lag(run_at) OVER (PARTITION BY league_id ORDER BY run_at) AS previous_run_at, league_id
    FROM (SELECT DISTINCT run_at, league_id FROM league_rosters)
    QUALIFY previous_run_at IS NOT NULL
), earlier AS (
    SELECT s.*, fantasy_team_name, player_name
    FROM steps s JOIN roster_entries e ON e.league_id = s.league_id AND e.run_at = s.previous_run_at
), later AS (
    SELECT s.*, fantasy_team_name, player_name FROM steps s JOIN roster_entries USING (run_at, league_id)
)
SELECT *,
       CASE WHEN (run_at, league_id, player_name) IN (SELECT (run_at, league_id, player_name) FROM earlier)
            THEN 'transfer_in' ELSE 'add' END AS move_type
FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *,
       CASE WHEN (run_at, league_id, player_name) IN (SELECT (run_at, league_id, player_name) FROM later)
            THEN 'transfer_out' ELSE 'drop' END
FROM (FROM earlier EXCEPT FROM later)
