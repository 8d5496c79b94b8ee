-- uses: roster_entries
WITH RECURSIVE steps AS (
    SELECT run_at, lag(run_at) OVER (PARTITION BY league_id ORDER BY run_at) AS previous_run_at, league_id
    FROM (SELECT DISTINCT run_at, league_id FROM league_rosters)
), teams AS (
    SELECT run_at, previous_run_at, league_id, fantasy_team_name AS team, list(player_name) AS players
    FROM roster_entries JOIN steps USING (run_at, league_id)
    GROUP BY ALL
), pairs AS (
    SELECT l.run_at, l.league_id, l.team, e.team AS previous_name,
           2 * len(list_intersect(l.players, e.players)) > len(list_distinct(l.players || e.players)) AS alike,
           bool_or(l.team = e.team) OVER (PARTITION BY l.run_at, l.league_id, l.team)
               OR bool_or(l.team = e.team) OVER (PARTITION BY l.run_at, l.league_id, e.team) AS has_namesake
    FROM teams l JOIN teams e ON e.league_id = l.league_id AND e.run_at = l.previous_run_at
), links AS (
    FROM pairs WHERE team = previous_name
    UNION ALL
    FROM pairs WHERE alike AND NOT has_namesake
    QUALIFY count(*) OVER (PARTITION BY run_at, league_id, team) = 1
        AND count(*) OVER (PARTITION BY run_at, league_id, previous_name) = 1
), linked AS (
    FROM teams LEFT JOIN links USING (run_at, league_id, team)
), lineage AS (
    SELECT run_at, league_id, team AS fantasy_team_name, previous_name,
           run_at AS first_run_at, team AS first_name, 0 AS renames
    FROM linked WHERE previous_name IS NULL
    UNION ALL
    SELECT l.run_at, l.league_id, l.team, l.previous_name,
           e.first_run_at, e.first_name, e.renames + (l.team <> l.previous_name)::INTEGER
    FROM lineage e
    JOIN linked l ON (l.previous_run_at, l.league_id, l.previous_name) = (e.run_at, e.league_id, e.fantasy_team_name)
)
FROM lineage
