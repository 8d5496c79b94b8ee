WITH listed AS (
    SELECT run_at, player, list(endpoint) AS lists
    FROM basketball_projections
    WHERE player IS NOT NULL
    GROUP BY run_at, player
), judged AS (
    SELECT run_at, player,
           list_filter(['overall', 'pg', 'sg', 'sf', 'pf', 'c', 'g', 'f'], lambda name: name IN lists) AS known,
           known = ['overall'] AS no_position,
           known[1] <> 'overall' AS not_in_overall,
           ('g' IN lists) <> list_has_any(lists, ['pg', 'sg']) AS guard_mismatch,
           ('f' IN lists) <> list_has_any(lists, ['sf', 'pf']) AS forward_mismatch
    FROM listed
)
SELECT run_at, player, conflict_type, array_to_string(known, ',') AS listed_on
FROM judged
UNPIVOT (applies FOR conflict_type IN (no_position, not_in_overall, guard_mismatch, forward_mismatch))
WHERE applies
