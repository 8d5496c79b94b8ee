"""Test the business rules of the basketball and football models on inputs small enough to verify by hand."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from draftmill.functions.literals import create_local_dataframe
from draftmill.operators.levels import compute_replacement_levels
from draftmill.operators.snapshots import DATE_COLUMN, upsert_snapshots, with_deltas
from draftmill.plans.basketball import models as basketball
from draftmill.plans.football import models as football
from tests.support import make_input_df, values

RUN_AT = datetime(2024, 2, 10, 21)
TODAY = RUN_AT.date()
STAT_LINE = {
    "pts": 1500,
    "fg3m": 100,
    "reb": 400,
    "ast": 300,
    "stl": 80,
    "blk": 40,
    "tov": 150,
}
HISTORY_SCHEMA = "player string, score double, projection_date date"


def basketball_players(spark, projection_entries, stat_entries):
    base_row = STAT_LINE | {"run_at": RUN_AT, "fg_pct": 0.5, "ft_pct": 0.75}
    projections = [
        base_row | {"endpoint": endpoint, "player": player}
        for endpoint, player in projection_entries
    ]
    stats = [
        {"run_at": RUN_AT, "player": player, "fga": 16, "fta": fta}
        for player, fta in stat_entries
    ]
    return basketball.players(
        make_input_df(spark, "basketball_projections", projections),
        make_input_df(spark, "basketball_stats", stats),
    )


def test_players_join_on_first_two_name_tokens(spark):
    projection_names = [
        "Ada Stone Jr.",
        "Solo",
        "Lee Van Dam",
        "ada stone",
        "José Núñez",
        None,
    ]
    stats_names = [
        "Ada Stone",
        "Solo",
        "Lee Van Dam",
        "Lee Van Horn",
        "Jose Nunez",
        None,
    ]
    players_df = basketball_players(
        spark, [("overall", n) for n in projection_names], [(n, 4) for n in stats_names]
    )
    assert values(players_df, "player") == [
        ("Ada Stone Jr.",),
        ("Lee Van Dam",),
        ("Lee Van Dam",),
        ("Solo",),
    ]


def test_position_flags_require_exact_name_and_score_propagates_null(spark):
    projection_entries = [
        ("overall", "A B"),
        ("pg", "A B"),
        ("pg", "A B"),
        ("g", "A B Jr."),
        ("overall", "C D"),
    ]
    players_df = basketball_players(
        spark, projection_entries, [("A B", 4), ("C D", None)]
    )
    expected = [("A B", 1, 0, 2779.0), ("C D", 0, 0, None)]
    assert (
        values(players_df, "player", "pos_pg", "pos_g", basketball.SCORE_COLUMN)
        == expected
    )


@pytest.mark.parametrize(
    ("scores", "place", "levels"),
    [
        ([50, 40, 40, 30, 20], 2, [40]),
        ([50, 40, 40, 30, 20], 3, [30]),
        ([None, 50, 40, 40, 30, 20], 3, [40]),
        ([50, 40, 40, 30, 20], 5, []),
    ],
)
def test_replacement_level_uses_dense_rank(spark, scores, place, levels):
    scores_df = create_local_dataframe(
        spark, [("C", score) for score in scores], "pool string, points double"
    )
    assert values(
        compute_replacement_levels(scores_df, [], {"points": {"C": place}}), "points"
    ) == list(zip(levels))


def test_valuations_are_null_without_position_level_and_empty_without_overall_level(
    spark,
):
    players_df = basketball_players(
        spark, [("overall", "A"), ("pg", "A"), ("c", "A")], [("A", 4)]
    )
    history_df = create_local_dataframe(
        spark, [("A", 2779.0, TODAY)], HISTORY_SCHEMA
    ).withColumnRenamed("score", basketball.SCORE_COLUMN)
    levels_df = create_local_dataframe(
        spark,
        [(RUN_AT, "ALL", 3000.0), (RUN_AT, "PG", 2000.0), (RUN_AT, "SG", 1.0)],
        f"run_at timestamp_ntz, pos string, {basketball.REPLACEMENT_LEVEL_COLUMN} double",
    )
    valuations_df = basketball.valuations(players_df, levels_df, history_df, [TODAY])
    columns = [f"value_over_{pool}" for pool in ("all_pos", "pg", "sg", "c")]
    assert values(valuations_df, *columns) == [(-221.0, 779.0, None, None)]
    assert basketball.valuations(
        players_df, levels_df.filter("pos <> 'ALL'"), history_df, [TODAY]
    ).isEmpty()


def test_deltas_use_calendar_day_lags_and_prune_partitions(spark, warehouse):
    snapshots = [
        ("A", 120, 5),
        ("A", 90, 1),
        ("A", 100, 0),
        ("B", 50, 0),
        ("C", 30, 1),
        ("C", None, 0),
    ]
    rows = [
        (player, score, TODAY - timedelta(days_ago))
        for player, score, days_ago in [*snapshots, ("A", 7, 9)]
    ]
    history_table = warehouse.partitioned_table("sport", "history", DATE_COLUMN)
    history_table.overwrite(
        create_local_dataframe(spark, [*rows, (None, 1, TODAY)], HISTORY_SCHEMA)
    )
    # Corrupt the partition that no lag refers to, so the test fails unless it is pruned.
    [pruned_file] = Path(history_table.location.uri).glob(
        f"*={TODAY - timedelta(9)}/*.parquet"
    )
    pruned_file.write_text("not Parquet")
    deltas = {f"delta_{lag}": ("score", lag) for lag in (1, 5, 10)}
    deltas_df = with_deltas(
        history_table.read([TODAY]), history_table.read(), "player", deltas, [TODAY]
    )
    assert values(deltas_df, "player", *deltas) == [
        (None, None, None, None),
        ("A", 10, -20, 0),
        ("B", 50, 50, 0),
        ("C", -30, 0, 0),
    ]


def test_rerun_upserts_history_by_key(spark, warehouse):
    history_table = warehouse.partitioned_table("sport", "history", DATE_COLUMN)
    yesterday = date(2024, 2, 9)
    rerun = (TODAY, {"A": 5, None: 6})
    for day, scores in [
        (yesterday, {"A": 1}),
        (TODAY, {"A": 3, "B": 4, None: 0}),
        rerun,
        rerun,
    ]:
        snapshot_df = create_local_dataframe(
            spark, [(*item, day) for item in scores.items()], HISTORY_SCHEMA
        )
        upsert_snapshots(history_table, snapshot_df, "player", [day])
    assert values(history_table.read()) == [
        (None, 6, TODAY),
        ("A", 1, yesterday),
        ("A", 5, TODAY),
        ("B", 4, TODAY),
    ]


def test_football_players_are_filtered_by_ownership_cleaned_and_deduplicated(spark):
    row = {
        "run_at": RUN_AT,
        "endpoint": "rb",
        "player_id": 1,
        "player_owned_avg": 5.1,
        "rank_ave": " 2.5 ",
    }
    rankings = [
        row,
        row | {"endpoint": "wr", "rank_ave": "2.50", "player_ecr_delta": 0.0},
        row | {"player_id": None, "rank_ave": "N/A"},
        row | {"player_id": 2, "player_owned_avg": 5.0},
        row | {"player_id": 3, "player_owned_avg": None},
        row | {"player_id": 4, "endpoint": "k"},
    ]
    players_df = football.players(make_input_df(spark, "football_rankings", rankings))
    assert values(players_df, "player_id", "rank_ave", "player_ecr_delta") == [
        (None, None, 0),
        (1, 2.5, 0),
    ]
