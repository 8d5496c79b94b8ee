-- uses: rankings_by_day
WITH changes AS (
    SELECT t.projection_date, t.pos, t.player_id, t.player_name,
           round(t.ppr_projs - y.ppr_projs, 6) AS ppr_change
    FROM rankings_by_day t
    JOIN rankings_by_day y ON y.player_id = t.player_id AND y.projection_date = t.projection_date - 1
    WHERE t.pos IN ('QB', 'RB', 'WR', 'TE')
)
SELECT projection_date, pos, CASE WHEN ppr_change > 0 THEN 'up' ELSE 'down' END AS direction,
       CAST(row_number() OVER (
           PARTITION BY projection_date, pos, direction ORDER BY abs(ppr_change) DESC, player_id
       ) AS INTEGER) AS place,
       player_id, player_name, ppr_change
FROM changes
WHERE ppr_change <> 0
QUALIFY place <= 10
