-- uses: ascii_names
SELECT player, ascii_name, count(*) OVER (PARTITION BY ascii_name) AS spellings
FROM ascii_names SEMI JOIN season_sheets USING (player)
