-- uses: rankings_by_name
WITH held AS (
    SELECT run_at, player_name, count(DISTINCT league_id) AS in_leagues,
           count(DISTINCT (league_id, fantasy_team_name)) FILTER (fantasy_team_name IS NOT NULL) AS on_teams
    FROM league_rosters
    WHERE player_name IS NOT NULL
    GROUP BY run_at, player_name
), runs AS (
    SELECT run_at, count(DISTINCT league_id) AS all_leagues FROM league_rosters GROUP BY run_at
)
SELECT run_at, player_name, coalesce(in_leagues, 0) AS leagues, coalesce(on_teams, 0) AS teams,
       100 * leagues / all_leagues AS rostered_pct, player_owned_avg AS reported_pct,
       round(rostered_pct - reported_pct, 6) AS gap_pct
FROM held FULL JOIN rankings_by_name USING (run_at, player_name) JOIN runs USING (run_at)
