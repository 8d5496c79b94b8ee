import random
from collections import Counter
from datetime import datetime
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr

from draftmill.functions.dates import run_day
from draftmill.functions.literals import create_local_dataframe
from draftmill.operators.frequent_pairs import find_frequent_pairs
from draftmill.plans.football.models import POSITIONS
from draftmill.plans.leagues import queries, rosters
from draftmill.plans.leagues.trades import find_even_trades
from draftmill.sources.tables import read_table
from tests.support import read_input_records, values

RUN_AT = datetime(2024, 2, 10)


@pytest.mark.parametrize("tile", [4, 100])
def test_frequent_pairs_are_exact_with_and_without_oversized_baskets(spark, tile):
    rng = random.Random(6)
    basket_sizes = [60, 55, 55, 30, 9, *[rng.randrange(1, 6) for _ in range(60)]]
    baskets = [sorted(rng.sample(range(70), size)) for size in basket_sizes]
    entries = [
        (1, basket_id, item)
        for basket_id, items in enumerate(baskets)
        for item in items
    ]
    item_counts = Counter(item for *_, item in entries)
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    pairs_df = find_frequent_pairs(
        create_local_dataframe(spark, entries, "run int, team int, item int"),
        "run",
        ["team"],
        3,
        tile,
    )
    assert values(pairs_df) == sorted(
        (1, a, b, support, item_counts[a], item_counts[b])
        for (a, b), support in pair_counts.items()
        if support >= 3
    )


def test_frequent_pairs_avoid_pair_explosion_for_two_huge_baskets(spark):
    items_df = spark.range(100_000).selectExpr("1 AS run", "id AS item")
    entries_df = items_df.withColumn("team", explode(expr("array(-1, -2, item DIV 2)")))
    assert find_frequent_pairs(entries_df, "run", ["team"], 3).count() == 50_000


def test_even_trades_with_ties_near_ties_and_skewed_team_sizes(spark, many_partitions):
    rng = random.Random(8)
    entries = {
        (league, rng.choice("AAAAAAABCD"), f"p{rng.randrange(150)}"): (
            rng.choice(POSITIONS),
            rng.randrange(spread) / 10 + rng.choice([0, 0, 1e-7, -2e-7, 3e-6]),
        )
        for league, size, spread in [(1, 400, 300), (2, 60, 3), (3, 3, 50), (4, 1, 5)]
        for _ in range(size)
    }
    expected = []
    for (league, team, player), (pos, points) in entries.items():
        candidates = [
            (round(abs(points - other_points), 6), other_player, other_team, other_pos)
            for (other_league, other_team, other_player), (
                other_pos,
                other_points,
            ) in entries.items()
            if other_league == league and other_team != team and other_pos != pos
        ]
        if candidates:
            points_diff, partner, partner_team, partner_pos = min(candidates)
            expected.append(
                (
                    RUN_AT,
                    league,
                    team,
                    player,
                    pos,
                    partner_team,
                    partner,
                    partner_pos,
                    points_diff,
                )
            )
    rosters_df = create_local_dataframe(
        spark,
        [(RUN_AT, *key, *value) for key, value in entries.items()],
        "run_at timestamp_ntz, league_id bigint, fantasy_team_name string, player_name string, "
        "pos string, ppr_projs double",
    )
    assert values(find_even_trades(rosters_df)) == sorted(expected)


def test_most_rostered(spark, odd_dir):
    counts = Counter(
        row["player_name"] for row in read_input_records(odd_dir, "league_rosters")
    )
    del counts[None]
    top_players = sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:100]
    assert values(queries.approx_most_rostered(spark, odd_dir)) == [
        (i, *row) for i, row in enumerate(top_players, 1)
    ]


def assert_reach_is_close(reach_df, data_dir) -> None:
    rows = read_input_records(data_dir, "league_rosters")
    estimates = values(reach_df)
    assert len(estimates) == 3 * len({row["run_at"].date() for row in rows})
    for day, measure, daily_count, cumulative_count in estimates:
        column = rosters.REACH_MEASURES[measure]
        daily_values = {
            (row["run_at"].date(), row[column])
            for row in rows
            if row[column] is not None
        }
        assert daily_count == pytest.approx(
            len({value for d, value in daily_values if d == day}), rel=0.03
        )
        assert cumulative_count == pytest.approx(
            len({value for d, value in daily_values if d <= day}), rel=0.03
        )


def test_roster_reach(spark, odd_dir):
    assert_reach_is_close(queries.approx_roster_reach(spark, odd_dir), odd_dir)


def test_reach_sketches_support_incremental_daily_loads(spark, odd_dir, warehouse):
    rosters_df = read_table(spark, odd_dir, "league_rosters")
    is_last_day = run_day() == rosters_df.agg(F.max(run_day())).first()[0]
    sketch_table = warehouse.partitioned_table(
        "football", "roster_sketches", "load_date"
    )
    for batch_df in (rosters_df.filter(~is_last_day), rosters_df.filter(is_last_day)):
        rosters.store_reach_sketches(batch_df, sketch_table)
    assert_reach_is_close(rosters.estimate_reach(sketch_table.read()), odd_dir)
