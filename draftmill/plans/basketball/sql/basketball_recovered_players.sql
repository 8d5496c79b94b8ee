-- uses: ascii_names, basketball_matches
WITH normal AS (
    SELECT player,
           regexp_replace(
               trim(regexp_replace(translate(lower(ascii_name), '.''', ''), ' +', ' ', 'g')),
               ' (jr|sr|ii|iii|iv)$', ''
           ) AS normal_name
    FROM ascii_names
), dropped AS (
    SELECT DISTINCT *
    FROM basketball_projections JOIN normal USING (player) ANTI JOIN basketball_matches USING (row_id)
    WHERE endpoint = 'overall'
), alone AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM basketball_stats) JOIN normal USING (player)
    QUALIFY count(*) OVER (PARTITION BY run_at, normal_name) = 1
)
SELECT run_at, p.row_id, s.row_id AS stats_row_id, p.player, p.team,
       p.pts + p.fg3m + p.reb + 2 * p.ast + 4 * p.stl + 4 * p.blk - 2 * p.tov
           + s.fga * (2 * p.fg_pct - 1) + s.fta * (p.ft_pct - 1) AS proj_fantasy_pts
FROM dropped p JOIN alone s USING (run_at, normal_name)
