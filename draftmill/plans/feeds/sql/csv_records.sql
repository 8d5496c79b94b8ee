-- Every non-blank record of every landed file, split into unquoted fields. The header has place 1.
WITH texts AS (
    SELECT *, regexp_extract_all(csv_text, '(?:"[^"]*"|[^"\r\n])+') AS lines FROM lake_files
), records AS (
    SELECT file_id, run_at, endpoint, line, place
    FROM texts, unnest(list_filter(lines, lambda l: trim(l) <> '')) WITH ORDINALITY AS t(line, place)
)
SELECT file_id, run_at, endpoint, place,
       list_transform(
           regexp_extract_all(',' || line, ',((?:"[^"]*"|[^",])*)', 1),
           lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
       ) AS fields
FROM records
