-- uses: csv_records
WITH registered AS (
    SELECT endpoint, list(field_name) AS declared FROM field_registry GROUP BY endpoint
), headers AS (
    SELECT file_id, run_at, endpoint, list_distinct(fields) AS found, coalesce(declared, []) AS wanted
    FROM csv_records LEFT JOIN registered USING (endpoint)
    WHERE place = 1
), compared AS (
    SELECT file_id, run_at, endpoint,
           list_sort(list_filter(wanted, lambda name: NOT list_contains(found, name))) AS missing_fields,
           list_sort(list_filter(found, lambda name: NOT list_contains(wanted, name))) AS unexpected_fields
    FROM headers
)
SELECT *, len(missing_fields) + len(unexpected_fields) = 0 AS passed FROM compared
