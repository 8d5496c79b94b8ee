-- uses: csv_records
SELECT r.file_id, CAST(r.place - 2 AS INTEGER) AS row_idx, r.endpoint, h.fields AS column_names,
       list_transform(
           list_resize(r.fields, len(h.fields)),
           lambda f: CASE WHEN f NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null') THEN f END
       ) AS cells,
       CAST(len(r.fields) AS INTEGER) AS field_count
FROM csv_records r
JOIN csv_records h ON h.file_id = r.file_id AND h.place = 1
WHERE r.place > 1
