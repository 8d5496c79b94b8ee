-- uses: basketball_valuations_backfill
SELECT * EXCLUDE (projection_date)
FROM basketball_valuations_backfill
WHERE projection_date = (SELECT CAST(max(run_at) AS DATE) FROM basketball_projections)
