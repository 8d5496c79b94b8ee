-- uses: rankings_by_day
WITH observed AS (
    SELECT player_id, projection_date AS observed_date, ppr_projs
    FROM rankings_by_day
    WHERE ppr_projs IS NOT NULL
), calendar AS (
    SELECT player_id,
           CAST(unnest(generate_series(
               min(observed_date), (SELECT max(run_at) FROM football_rankings), INTERVAL 1 DAY
           )) AS DATE) AS projection_date
    FROM observed
    GROUP BY player_id
)
SELECT c.player_id, projection_date, observed_date, ppr_projs,
       CAST(projection_date - observed_date AS INTEGER) AS age_days,
       ppr_projs - lag(ppr_projs) OVER (PARTITION BY c.player_id ORDER BY projection_date) AS day_change
FROM calendar c ASOF JOIN observed o ON o.player_id = c.player_id AND projection_date >= observed_date
