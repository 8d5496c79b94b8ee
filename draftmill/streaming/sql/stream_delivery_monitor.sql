SELECT date_trunc('hour', arrived_at) AS window_start, endpoint,
       count(*) AS rows_received,
       count(DISTINCT row_id) AS distinct_rows,
       count(DISTINCT row_id) FILTER (arrived_at > run_at + INTERVAL 1 HOUR) AS late_rows,
       CAST(floor(max(epoch_us(arrived_at) - epoch_us(run_at)) / 1e6) AS BIGINT) AS max_delay_seconds,
       min(run_at) AS oldest_run_at
FROM basketball_projections
GROUP BY ALL
