-- uses: roster_entries
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY run_at, player_name) AS teams,
           count(DISTINCT (league_id, fantasy_team_name)) OVER (PARTITION BY run_at) AS all_teams
    FROM roster_entries
)
SELECT run_at, a.player_name AS player_a, b.player_name AS player_b,
       count(*) AS teams_both, a.teams AS teams_a, b.teams AS teams_b,
       count(*) * a.all_teams / (a.teams * b.teams) AS lift
FROM counted a JOIN counted b USING (run_at, league_id, fantasy_team_name)
WHERE a.player_name < b.player_name
GROUP BY run_at, player_a, player_b, a.teams, b.teams, a.all_teams
HAVING count(*) >= 3
