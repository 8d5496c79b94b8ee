WITH sides AS (
    SELECT run_at, 'projections' AS side, player, row_id FROM basketball_projections WHERE endpoint = 'overall'
    UNION
    SELECT run_at, 'stats', player, row_id FROM basketball_stats
), named AS (
    SELECT *, split_part(player, ' ', 1) AS token_1, split_part(player, ' ', 2) AS token_2
    FROM sides
    WHERE player IS NOT NULL
)
SELECT n.*, count(o.row_id) AS match_count, count(*) FILTER (o.player = n.player) AS exact_count,
       CASE count(o.row_id) WHEN 0 THEN 'unmatched' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS status
FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM named) n
LEFT JOIN named o
  ON o.run_at = n.run_at AND o.token_1 = n.token_1 AND o.token_2 = n.token_2 AND o.side <> n.side
GROUP BY ALL
