-- uses: basketball_players, basketball_history, basketball_benchmarks, basketball_valuations
WITH tests (model, column_name, test_name) AS (
    VALUES ('basketball_players', 'player', 'unique'),
           ('basketball_players', 'player', 'not_null'),
           ('basketball_history', 'player', 'not_null'),
           ('basketball_valuations', 'player', 'unique'),
           ('basketball_valuations', 'player', 'not_null'),
           ('basketball_benchmarks', 'pos', 'unique'),
           ('basketball_benchmarks', 'pos', 'not_null'),
           ('basketball_benchmarks', 'proj_benchmark_pts', 'not_null')
), last_run AS (
    SELECT max(run_at) AS run_at FROM basketball_projections
), cells (model, column_name, cell) AS (
    SELECT 'basketball_players', 'player', CAST(player AS VARCHAR)
    FROM basketball_players SEMI JOIN last_run USING (run_at)
    UNION ALL
    SELECT 'basketball_history', 'player', CAST(player AS VARCHAR) FROM basketball_history
    UNION ALL
    SELECT 'basketball_valuations', 'player', CAST(player AS VARCHAR) FROM basketball_valuations
    UNION ALL
    SELECT 'basketball_benchmarks', 'pos', CAST(pos AS VARCHAR)
    FROM basketball_benchmarks SEMI JOIN last_run USING (run_at)
    UNION ALL
    SELECT 'basketball_benchmarks', 'proj_benchmark_pts', CAST(proj_benchmark_pts AS VARCHAR)
    FROM basketball_benchmarks SEMI JOIN last_run USING (run_at)
), counted AS (
    SELECT *, count(*) AS times FROM cells GROUP BY ALL
)
SELECT model, column_name, test_name, CAST(coalesce(sum(times), 0) AS BIGINT) AS row_count,
       CASE test_name WHEN 'unique' THEN count(cell) FILTER (times > 1)
            ELSE coalesce(max(times) FILTER (cell IS NULL), 0) END AS failures,
       failures = 0 AS passed
FROM tests LEFT JOIN counted USING (model, column_name)
GROUP BY model, column_name, test_name
