-- Every data cell under its header name, with its value as a printed number.
-- uses: csv_scan
WITH cells AS (
    SELECT file_id, row_idx, run_at, endpoint, field_name,
           cells[list_position(column_names, field_name)] AS cell, replace(cell, ',', '') AS digits
    FROM csv_scan JOIN lake_files USING (file_id, endpoint), unnest(list_distinct(column_names)) t(field_name)
)
SELECT * EXCLUDE (digits),
       CASE WHEN regexp_full_match(digits, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 AND isfinite(TRY_CAST(digits AS DOUBLE))
            THEN TRY_CAST(digits AS DOUBLE) END AS number
FROM cells
