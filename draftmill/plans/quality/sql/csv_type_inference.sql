-- uses: csv_cells
SELECT run_at, endpoint, field_name, count(cell) AS value_count, count(*) - count(cell) AS null_count,
       CASE WHEN bool_and(regexp_full_match(coalesce(cell, ''), ' *[+-]?[0-9]+ *')) THEN 'integer'
            WHEN bool_and(regexp_full_match(
                coalesce(cell, '0'), ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'
            )) THEN 'float'
            ELSE 'varchar' END AS inferred_type,
       data_type AS registered_type,
       inferred_type IS DISTINCT FROM data_type AS differs
FROM csv_cells LEFT JOIN field_registry USING (endpoint, field_name)
GROUP BY run_at, endpoint, field_name, data_type
