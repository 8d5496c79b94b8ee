-- uses: football_history
WITH spans AS (
    SELECT DISTINCT projection_date AS today, unnest([1, 3, 5, 10]) AS lag_days FROM football_history
), signed AS (
    SELECT today, lag_days, player_id, ppr_projs_ros, half_ppr_projs_ros,
           today - lag_days IN (SELECT today FROM spans) AS snapshot_exists,
           CASE WHEN projection_date = today THEN 1 ELSE -1 END AS sign
    FROM spans JOIN football_history ON projection_date IN (today, today - lag_days)
    WHERE player_id IS NOT NULL
)
SELECT today AS projection_date, lag_days, player_id, snapshot_exists,
       coalesce(sum(sign * ppr_projs_ros) FILTER (snapshot_exists), 0) AS ppr_delta,
       coalesce(sum(sign * half_ppr_projs_ros) FILTER (snapshot_exists), 0) AS half_ppr_delta
FROM signed
GROUP BY today, lag_days, player_id, snapshot_exists
