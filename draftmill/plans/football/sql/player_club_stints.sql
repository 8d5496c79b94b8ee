-- uses: rankings_by_day
WITH days AS (
    SELECT player_id, projection_date, player_team_id AS team, pos,
           row_number() OVER (PARTITION BY player_id ORDER BY projection_date)
               - row_number() OVER (PARTITION BY player_id, team, pos ORDER BY projection_date) AS stretch
    FROM rankings_by_day
)
SELECT player_id, min(projection_date) AS valid_from,
       lead(valid_from) OVER (PARTITION BY player_id ORDER BY valid_from) AS valid_to,
       max(projection_date) AS last_seen, team, pos, CAST(count(*) AS INTEGER) AS days_seen
FROM days
GROUP BY player_id, team, pos, stretch
