-- uses: football_players, football_history, football_benchmarks, football_valuations
WITH tests (model, column_name, test_name) AS (
    VALUES ('football_players', 'player_id', 'unique'),
           ('football_players', 'player_id', 'not_null'),
           ('football_history', 'player_id', 'not_null'),
           ('football_valuations', 'player_id', 'unique'),
           ('football_valuations', 'player_id', 'not_null'),
           ('football_benchmarks', 'pos', 'unique'),
           ('football_benchmarks', 'pos', 'not_null'),
           ('football_benchmarks', 'ppr_benchmark_ros', 'not_null'),
           ('football_benchmarks', 'half_ppr_benchmark_ros', 'not_null')
), last_run AS (
    SELECT max(run_at) AS run_at FROM football_rankings
), cells (model, column_name, cell) AS (
    SELECT 'football_players', 'player_id', CAST(player_id AS VARCHAR)
    FROM football_players SEMI JOIN last_run USING (run_at)
    UNION ALL
    SELECT 'football_history', 'player_id', CAST(player_id AS VARCHAR) FROM football_history
    UNION ALL
    SELECT 'football_valuations', 'player_id', CAST(player_id AS VARCHAR) FROM football_valuations
    UNION ALL
    SELECT 'football_benchmarks', 'pos', CAST(pos AS VARCHAR)
    FROM football_benchmarks SEMI JOIN last_run USING (run_at)
    UNION ALL
    SELECT 'football_benchmarks', 'ppr_benchmark_ros', CAST(ppr_benchmark_ros AS VARCHAR)
    FROM football_benchmarks SEMI JOIN last_run USING (run_at)
    UNION ALL
    SELECT 'football_benchmarks', 'half_ppr_benchmark_ros', CAST(half_ppr_benchmark_ros AS VARCHAR)
    FROM football_benchmarks SEMI JOIN last_run USING (run_at)
), counted AS (
    SELECT *, count(*) AS times FROM cells GROUP BY ALL
)
SELECT model, column_name, test_name, CAST(coalesce(sum(times), 0) AS BIGINT) AS row_count,
       CASE test_name WHEN 'unique' THEN count(cell) FILTER (times > 1)
            ELSE coalesce(max(times) FILTER (cell IS NULL), 0) END AS failures,
       failures = 0 AS passed
FROM tests LEFT JOIN counted USING (model, column_name)
GROUP BY model, column_name, test_name
