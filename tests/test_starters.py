import random
from collections import Counter
from datetime import datetime

from draftmill.functions.literals import create_local_dataframe
from draftmill.plans.basketball.models import POSITION_FLAGS, SCORE_COLUMN
from draftmill.plans.basketball.queries import starter_slot_allocation
from draftmill.plans.basketball.starters import allocate_starters
from tests.brute_force import group_rows
from tests.support import run_reference_sql


def assert_greedy_assignment(starters_df, players: list[dict], slots: int) -> None:
    """Check starters against a greedy pass over all players, using Hall's theorem to test slot feasibility."""
    starters_by_run = group_rows(starters_df.orderBy("pick").collect(), "run_at")
    for run, rows in group_rows(
        (row for row in players if row[SCORE_COLUMN] is not None), "run_at"
    ).items():
        picked, slot_demand = {}, Counter()
        for row in sorted(rows, key=lambda row: (-row[SCORE_COLUMN], row["player"])):
            eligible_mask = sum(
                row[flag] << bit for bit, flag in enumerate(POSITION_FLAGS.values())
            )
            supersets = [mask for mask in range(128) if eligible_mask & ~mask == 0]
            if row["player"] not in picked and all(
                slot_demand[mask] < slots * mask.bit_count() for mask in supersets
            ):
                picked[row["player"]] = row
                slot_demand.update(supersets)
        expected = [
            (pick, name, row[SCORE_COLUMN])
            for pick, (name, row) in enumerate(picked.items(), 1)
        ]
        assert [
            (row.pick, row.player, row[SCORE_COLUMN]) for row in starters_by_run[run]
        ] == expected
        assert all(
            picked[row.player][POSITION_FLAGS[row.slot]] for row in starters_by_run[run]
        )
        assert max(Counter(row.slot for row in starters_by_run[run]).values()) <= slots


def test_allocation_matches_greedy_reference_on_sample_data(spark, odd_dir):
    players = run_reference_sql(odd_dir, "basketball_players").to_pylist()
    assert_greedy_assignment(starter_slot_allocation(spark, odd_dir), players, slots=10)


def test_allocation_handles_ties_rare_positions_and_ineligible_players(spark):
    rng = random.Random(9)
    position_probs = [0.6, 0.4, 0.2, 0.1, 0.05, 0.02, 0.005]
    rows = [
        (
            datetime(2024, 2, day),
            f"p{index}",
            rng.randrange(30),
            *(int(rng.random() < p) for p in position_probs),
        )
        for day in range(1, 11)
        for index in range(200)
    ]
    flags_ddl = ", ".join(f"{flag} int" for flag in POSITION_FLAGS.values())
    players_df = create_local_dataframe(
        spark,
        rows,
        f"run_at timestamp_ntz, player string, {SCORE_COLUMN} double, {flags_ddl}",
    )
    assert_greedy_assignment(
        allocate_starters(players_df, slots=2),
        players_df.toArrow().to_pylist(),
        slots=2,
    )
