-- uses: csv_cells
SELECT endpoint, max(cell) FILTER (field_name = 'Player') AS player,
       CAST(run_at AS DATE) AS projection_date, run_at,
       max(cell) FILTER (field_name = 'Team') AS team,
       max(number) FILTER (field_name = 'PTS') AS pts,
       max(number) FILTER (field_name = 'REB') AS reb,
       max(number) FILTER (field_name = 'AST') AS ast,
       max(number) FILTER (field_name = 'BLK') AS blk,
       max(number) FILTER (field_name = 'STL') AS stl,
       max(number) FILTER (field_name = 'FG%') AS fg_pct,
       max(number) FILTER (field_name = 'FT%') AS ft_pct,
       max(number) FILTER (field_name = '3PM') AS fg3m,
       max(number) FILTER (field_name = 'GP') AS gp,
       max(number) FILTER (field_name = 'MIN') AS mins,
       max(number) FILTER (field_name = 'TO') AS tov
FROM csv_cells
WHERE endpoint IN ('overall', 'pg', 'sg', 'sf', 'pf', 'c', 'g', 'f')
GROUP BY endpoint, run_at, file_id, row_idx
HAVING player IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY endpoint, player, projection_date ORDER BY run_at DESC, file_id, row_idx
) = 1
