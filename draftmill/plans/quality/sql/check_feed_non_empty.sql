-- uses: csv_scan
WITH expected AS (
    SELECT DISTINCT unnest((SELECT list(DISTINCT endpoint) FROM field_registry)) AS endpoint,
           CAST(run_at AS DATE) AS load_date
    FROM lake_files
), latest AS (
    SELECT endpoint, CAST(run_at AS DATE) AS load_date, run_at,
           count(DISTINCT file_id) AS files, count(row_idx) AS records
    FROM lake_files LEFT JOIN csv_scan USING (file_id, endpoint)
    GROUP BY endpoint, run_at
    QUALIFY run_at = max(run_at) OVER (PARTITION BY endpoint, load_date)
)
SELECT endpoint, load_date, run_at, coalesce(files, 0) AS file_count, coalesce(records, 0) AS row_count,
       row_count > 0 AS passed
FROM expected LEFT JOIN latest USING (endpoint, load_date)
