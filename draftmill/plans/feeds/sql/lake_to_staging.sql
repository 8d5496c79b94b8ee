-- uses: csv_cells, schema_conform_rejects
WITH latest AS (
    SELECT endpoint, max(run_at) AS run_at FROM csv_cells GROUP BY endpoint
), staged AS (
    SELECT DISTINCT endpoint, file_id, row_idx
    FROM csv_cells JOIN latest USING (endpoint, run_at)
    ANTI JOIN schema_conform_rejects USING (file_id, row_idx)
)
SELECT f.endpoint, f.field_name, l.run_at,
       count(s.file_id) AS row_count,
       count(s.file_id) - count(c.cell) AS null_count,
       sum(c.number) FILTER (f.data_type <> 'varchar') AS total,
       CAST(max(length(c.cell)) FILTER (f.data_type = 'varchar') AS INTEGER) AS max_length
FROM field_registry f
LEFT JOIN latest l ON l.endpoint = f.endpoint
LEFT JOIN staged s ON s.endpoint = f.endpoint
LEFT JOIN csv_cells c ON c.file_id = s.file_id AND c.row_idx = s.row_idx AND c.field_name = f.field_name
GROUP BY f.endpoint, f.field_name, l.run_at
