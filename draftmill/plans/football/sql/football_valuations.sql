-- uses: football_valuations_backfill
SELECT * EXCLUDE (projection_date)
FROM football_valuations_backfill
WHERE projection_date = (SELECT CAST(max(run_at) AS DATE) FROM football_rankings)
