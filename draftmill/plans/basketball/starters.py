"""Starter slot allocation, where a player eligible at several positions can fill only one slot."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, desc, explode, when

from draftmill.operators.selection import get_top_n_per_key
from draftmill.plans.basketball.models import POSITION_FLAGS, SCORE_COLUMN

SLOTS_PER_POSITION = 10

_STARTERS_SCHEMA = (
    f"run_at timestamp_ntz, player string, {SCORE_COLUMN} double, pick int, slot string"
)


def allocate_starters(players: DataFrame, slots: int = SLOTS_PER_POSITION) -> DataFrame:
    """Greedily select each run's starters by score, adding a player if every selected player can still get a slot.

    With S total slots, a player cannot start at a position where S others rank higher: at least one of
    them would be unassigned and could take the slot. Keeping only the top S per position therefore gives
    the exact result and limits the matching to 7 * S rows per run, regardless of the number of players.
    """
    positions = array_compact(
        array(*(when(col(flag) == 1, pos) for pos, flag in POSITION_FLAGS.items()))
    )
    candidates = (
        players.dropna(subset=SCORE_COLUMN)
        .groupBy("run_at", "player", *POSITION_FLAGS.values())
        .agg(F.max(SCORE_COLUMN).alias(SCORE_COLUMN))
        .select("run_at", "player", SCORE_COLUMN, positions.alias("positions"))
    )
    by_position = candidates.withColumn("pos", explode("positions"))
    top_candidates = get_top_n_per_key(
        by_position,
        ["run_at", "pos"],
        [desc(SCORE_COLUMN), "player"],
        slots * len(POSITION_FLAGS),
    )
    by_run = top_candidates.drop("pos", "place").groupBy("run_at")
    return by_run.applyInPandas(
        lambda pdf: _allocate_run_slots(pdf, slots), _STARTERS_SCHEMA
    )


def _allocate_run_slots(candidates: pd.DataFrame, slots: int) -> pd.DataFrame:
    ranked = candidates.drop_duplicates("player").sort_values(
        [SCORE_COLUMN, "player"], ascending=[False, True]
    )
    eligible_positions = dict(zip(ranked["player"], ranked["positions"]))
    assignments = {position: [] for position in POSITION_FLAGS}

    def try_assign_slot(player: str, visited: set[str]) -> bool:
        """Try to assign the player a slot, reassigning others along an augmenting path if needed."""
        for position in eligible_positions[player]:
            if position in visited:
                continue
            visited.add(position)
            assigned_players = assignments[position]
            if len(assigned_players) < slots:
                assigned_players.append(player)
                return True
            for slot_index, assigned_player in enumerate(assigned_players):
                if try_assign_slot(assigned_player, visited):
                    assigned_players[slot_index] = player
                    return True
        return False

    starters = ranked[
        [try_assign_slot(player, set()) for player in eligible_positions]
    ].drop(columns="positions")
    slot_by_player = {
        player: position
        for position, players in assignments.items()
        for player in players
    }
    return starters.assign(
        pick=range(1, len(starters) + 1), slot=starters["player"].map(slot_by_player)
    )
