WITH parsed AS (
    SELECT DISTINCT row_id, season, player, tm IS NOT DISTINCT FROM 'TOT' AS is_total,
           list_transform([g, pts], lambda text: TRY_CAST(regexp_extract(
               replace(text, ',', ''), '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$'
           ) AS DOUBLE)) AS n
    FROM season_sheets
    WHERE rk IS DISTINCT FROM 'Rk' AND player IS NOT NULL
), lines AS (
    SELECT *, CASE WHEN n[1] = floor(n[1]) THEN TRY_CAST(n[1] AS INTEGER) END AS g, n[2] AS pts FROM parsed
)
SELECT season, player,
       first(g ORDER BY row_id) FILTER (is_total) AS total_games,
       first(pts ORDER BY row_id) FILTER (is_total) AS total_pts,
       count(*) FILTER (NOT is_total) AS club_rows,
       CAST(coalesce(sum(g) FILTER (NOT is_total), 0) AS BIGINT) AS club_games,
       sum(g * pts) FILTER (NOT is_total) / nullif(sum(g) FILTER (NOT is_total AND pts IS NOT NULL), 0)
           AS club_pts,
       total_games IS NOT DISTINCT FROM club_games AS games_agree
FROM lines
GROUP BY season, player
HAVING bool_or(is_total)
