-- Each player's first row on the overall list of a run.
SELECT *
FROM basketball_projections
WHERE endpoint = 'overall' AND player IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_at, player ORDER BY row_id) = 1
