-- uses: rankings_by_day
SELECT t.player_id, t.projection_date, t.ppr_projs,
       CAST(count(*) FILTER (t.projection_date - e.projection_date < 7) AS INTEGER) AS days_seen,
       avg(e.ppr_projs) FILTER (t.projection_date - e.projection_date < 7) AS mean_7d,
       min(e.ppr_projs) FILTER (t.projection_date - e.projection_date < 7) AS low_7d,
       max(e.ppr_projs) FILTER (t.projection_date - e.projection_date < 7) AS high_7d,
       max(e.ppr_projs) AS peak,
       max(e.ppr_projs) - t.ppr_projs AS below_peak
FROM rankings_by_day t
JOIN rankings_by_day e ON e.player_id = t.player_id AND e.projection_date <= t.projection_date
WHERE t.ppr_projs IS NOT NULL AND e.ppr_projs IS NOT NULL
GROUP BY t.player_id, t.projection_date, t.ppr_projs
