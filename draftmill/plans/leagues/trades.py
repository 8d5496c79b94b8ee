"""Find even trades by matching each player to the closest-projected player at another position on a rival team.

To avoid generating all pairs, a scan over each league in order of projected points finds the gap to the
nearest partner. A join on the bucketed value then identifies that partner.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    explode,
    floor,
    least,
    struct,
    when,
)

from draftmill.functions.numbers import REPORTED_DECIMALS, round_for_report
from draftmill.operators.joins import lookup_join
from draftmill.operators.ordering import OrderedGroups, first_after, last_before
from draftmill.operators.selection import first_per_key, get_top_n_per_key
from draftmill.plans.football.models import POSITIONS
from draftmill.plans.leagues.rosters import LEAGUE_KEYS, TEAM_KEYS

# Gaps within this tolerance may be equal after rounding. Values are joined on buckets wider than the tolerance.
_GAP_TOLERANCE = 2 * 10.0**-REPORTED_DECIMALS
_BUCKET_WIDTH = 5 * _GAP_TOLERANCE

_NEIGHBOUR_LOOKUPS = {"below": last_before, "above": first_after}


def find_even_trades(entries: DataFrame) -> DataFrame:
    """Match each startable entry to the partner with the smallest projection gap, breaking ties by name, then team."""
    ordered_groups = OrderedGroups.of(
        entries, LEAGUE_KEYS, ["ppr_projs", "fantasy_team_name", "player_name"]
    )
    with_neighbours = _with_nearest_values(ordered_groups)
    gaps = {
        side: round_for_report(F.abs(col("ppr_projs") - col(side)))
        for side in _NEIGHBOUR_LOOKUPS
    }
    buckets = [
        when(gaps[side] == col("ppr_gap"), _value_bucket(col(side) + offset))
        for side, signed_tolerance in (
            ("below", -_GAP_TOLERANCE),
            ("above", _GAP_TOLERANCE),
        )
        for offset in (0, signed_tolerance)
    ]
    probes = with_neighbours.withColumn("ppr_gap", least(*gaps.values())).withColumn(
        "cell", explode(array_distinct(array_compact(array(*buckets))))
    )
    matches = lookup_join(
        probes,
        _get_trade_candidates(ordered_groups.rows),
        [*LEAGUE_KEYS, "cell"],
        "inner",
    ).filter(
        (col("partner_team") != col("fantasy_team_name"))
        & (col("partner_pos") != col("pos"))
        & (
            round_for_report(F.abs(col("ppr_projs") - col("partner_ppr")))
            == col("ppr_gap")
        )
    )
    best_matches = first_per_key(
        matches, [*TEAM_KEYS, "player_name"], ["partner_player", "partner_team"]
    )
    return best_matches.select(
        *TEAM_KEYS,
        "player_name",
        "pos",
        "partner_team",
        "partner_player",
        "partner_pos",
        "ppr_gap",
    )


def _value_bucket(value: Column) -> Column:
    return floor(value / _BUCKET_WIDTH + 0.5)


def _get_trade_candidates(entries: DataFrame) -> DataFrame:
    """Keep the first candidate from each of two teams per league, position and value, so at least one is a rival."""
    group_keys = [*LEAGUE_KEYS, "partner_pos", "partner_ppr"]
    renamed = entries.withColumnsRenamed(
        {
            "pos": "partner_pos",
            "ppr_projs": "partner_ppr",
            "fantasy_team_name": "partner_team",
        }
    )
    first_per_team = renamed.groupBy(*group_keys, "partner_team").agg(
        F.min("player_name").alias("partner_player")
    )
    candidates = get_top_n_per_key(
        first_per_team, group_keys, ["partner_player", "partner_team"], 2
    ).drop("place")
    return candidates.withColumn("cell", _value_bucket(col("partner_ppr")))


def _with_nearest_values(ordered_groups: OrderedGroups) -> DataFrame:
    """Add the projection of the nearest partner `below` and `above` each entry, or null if there is none.

    For each position, the first pass finds the nearest entry at any other position. That entry may be a
    teammate, so a second pass tracks a fallback: the value at which the nearest entry's team last changed.
    """
    team = col("fantasy_team_name")
    entry = struct(col("ppr_projs").alias("value"), team.alias("team"))
    nearest_exprs = {}
    fallback_exprs = {}
    value_exprs = {side: [] for side in _NEIGHBOUR_LOOKUPS}
    for side, find_neighbour in _NEIGHBOUR_LOOKUPS.items():
        for position in POSITIONS:
            column_name = f"{side}_{position}"
            is_same_position = col("pos") == position
            rival_value = when(
                col(f"{column_name}.team") != team, col(f"{column_name}.value")
            )
            nearest_exprs[column_name] = find_neighbour(when(~is_same_position, entry))
            fallback_exprs[f"beyond_{column_name}"] = find_neighbour(
                when(~is_same_position, rival_value)
            )
            value_exprs[side].append(
                when(is_same_position, coalesce(rival_value, f"beyond_{column_name}"))
            )
    with_neighbours = ordered_groups.add(**nearest_exprs).add(**fallback_exprs).rows
    return with_neighbours.select(
        *ordered_groups.rows.columns,
        *(coalesce(*value_exprs[side]).alias(side) for side in _NEIGHBOUR_LOOKUPS),
    )
