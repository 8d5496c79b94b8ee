-- uses: csv_cells
SELECT file_id, row_idx, field_name, run_at, endpoint, cell,
       CASE WHEN data_type = 'varchar' THEN CASE WHEN length(cell) > max_width THEN 'too_long' END
            WHEN number IS NULL THEN 'not_a_number'
            WHEN data_type = 'integer'
                 AND (number <> floor(number) OR number NOT BETWEEN -2147483648 AND 2147483647)
            THEN 'not_an_integer'
       END AS reason
FROM csv_cells JOIN field_registry USING (endpoint, field_name)
WHERE cell IS NOT NULL AND reason IS NOT NULL
