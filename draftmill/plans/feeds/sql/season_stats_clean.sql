-- uses: ascii_names
WITH firsts AS (
    SELECT row_id, season, coalesce(COLUMNS(* EXCLUDE (row_id, season)), '0.0')
    FROM season_sheets
    WHERE rk IS DISTINCT FROM 'Rk'
    QUALIFY row_number() OVER (PARTITION BY season, coalesce(player, '0.0') ORDER BY row_id) = 1
), parsed AS (
    SELECT *,
           list_transform(
               [g, gs, mp, fg, fga, fg_pct, fg3, fg3a, fg3_pct, fg2, fg2a, fg2_pct, efg_pct, ft, fta,
                ft_pct, orb, drb, trb, ast, stl, blk, tov, pf, pts],
               lambda text: TRY_CAST(regexp_extract(
                   replace(text, ',', ''), '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$'
               ) AS DOUBLE)
           ) AS n
    FROM firsts
)
SELECT row_id, season, rk, ascii_name AS player, pos, age, tm,
       CASE WHEN n[1] = floor(n[1]) THEN TRY_CAST(n[1] AS INTEGER) END AS g,
       CASE WHEN n[2] = floor(n[2]) THEN TRY_CAST(n[2] AS INTEGER) END AS gs,
       n[3] AS mp, n[4] AS fg, n[5] AS fga, n[6] AS fg_pct, n[7] AS fg3, n[8] AS fg3a, n[9] AS fg3_pct,
       n[10] AS fg2, n[11] AS fg2a, n[12] AS fg2_pct, n[13] AS efg_pct, n[14] AS ft, n[15] AS fta,
       n[16] AS ft_pct, n[17] AS orb, n[18] AS drb, n[19] AS trb, n[20] AS ast, n[21] AS stl, n[22] AS blk,
       n[23] AS tov, n[24] AS pf, n[25] AS pts
FROM parsed JOIN ascii_names USING (player)
