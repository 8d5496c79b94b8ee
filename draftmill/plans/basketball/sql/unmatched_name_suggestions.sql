-- DuckDB measures edit distance in bytes, so each pair's non-ASCII letters are first recoded as capitals.
WITH known AS (
    SELECT DISTINCT player AS name FROM basketball_stats WHERE player IS NOT NULL
), unmatched AS (
    SELECT DISTINCT player
    FROM basketball_projections
    ANTI JOIN known ON string_split(name || ' ', ' ')[:2] = string_split(player || ' ', ' ')[:2]
    WHERE endpoint = 'overall' AND player IS NOT NULL
), compared AS (
    SELECT player, name,
           coalesce(array_to_string(
               list_distinct(regexp_extract_all(lower(player || name), '[^[:ascii:]]')), ''), '') AS letters,
           levenshtein(translate(lower(player), letters, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                       translate(lower(name), letters, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')) AS edits
    FROM unmatched JOIN known ON abs(length(player) - length(name)) <= 2
)
SELECT player, first(name ORDER BY edits, name) AS suggestion, CAST(min(edits) AS INTEGER) AS distance,
       count(name) AS candidates
FROM unmatched LEFT JOIN (SELECT * FROM compared WHERE edits <= 2) USING (player)
GROUP BY player
