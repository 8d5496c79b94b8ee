-- Every pair of an overall projection and a statistics row of its run whose first two name tokens agree.
SELECT p.*, s.row_id AS stats_row_id, s.arrived_at AS stats_arrived_at, s.fga, s.fta,
       s.fga * p.fg_pct AS fgm, s.fta * p.ft_pct AS ftm,
       p.pts + p.fg3m + p.reb + 2 * p.ast + 4 * p.stl + 4 * p.blk - 2 * p.tov
           + 2 * fgm - s.fga + ftm - s.fta AS score
FROM basketball_projections p
JOIN basketball_stats s
  ON s.run_at = p.run_at AND string_split(s.player || ' ', ' ')[:2] = string_split(p.player || ' ', ' ')[:2]
WHERE p.endpoint = 'overall'
