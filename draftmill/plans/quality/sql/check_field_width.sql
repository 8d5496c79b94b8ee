-- uses: csv_cells
SELECT run_at, endpoint, field_name, coalesce(max_width, 64) AS width_limit,
       CAST(max(length(cell)) AS INTEGER) AS max_length,
       count(*) FILTER (length(cell) > coalesce(max_width, 64)) AS too_long,
       too_long = 0 AS passed
FROM (SELECT DISTINCT run_at, endpoint FROM lake_files)
JOIN field_registry USING (endpoint)
LEFT JOIN csv_cells USING (run_at, endpoint, field_name)
GROUP BY run_at, endpoint, field_name, max_width
