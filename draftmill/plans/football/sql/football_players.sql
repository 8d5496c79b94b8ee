SELECT DISTINCT * EXCLUDE (row_id, arrived_at, endpoint)
    REPLACE (
        coalesce(player_ecr_delta, 0) AS player_ecr_delta,
        CASE WHEN regexp_full_match(rank_ave, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             THEN CAST(rank_ave AS DOUBLE) END AS rank_ave
    )
    RENAME (
        player_team_id AS team, player_position_id AS pos,
        ppr_projs AS ppr_projs_ros, half_ppr_projs AS half_ppr_projs_ros
    )
FROM football_rankings
WHERE endpoint IN ('qb', 'rb', 'wr', 'te') AND player_owned_avg > 5
