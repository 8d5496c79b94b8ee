"""Detect fantasy trades from consecutive roster snapshots and grade them by value over replacement."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    expr,
    lag,
    lit,
    sort_array,
    struct,
    when,
)

from draftmill.functions.dates import is_run
from draftmill.functions.numbers import round_for_report
from draftmill.operators.joins import join_summary, lookup_join
from draftmill.operators.runs import get_latest_run
from draftmill.plans.football import models
from draftmill.plans.football.rankings import deduplicate_by_name
from draftmill.plans.leagues.rosters import (
    LEAGUE_KEYS,
    NAME,
    TEAM_KEYS,
    get_league_runs,
)
from draftmill.sources.scratch import materialize


def find_player_transfers(rosters: DataFrame) -> DataFrame:
    """Find players rostered only by one team (`giver`) in a league's run and only by another (`taker`) in the next."""
    by_player = (
        rosters.select(*TEAM_KEYS, "player_name")
        .dropna()
        .groupBy(*LEAGUE_KEYS, "player_name")
    )
    player_teams = by_player.agg(
        F.min("fantasy_team_name").alias("taker"),
        F.max("fantasy_team_name").alias("last"),
    )
    # Each window partition has at most one row per run, regardless of how many teams roster the player.
    player_window = Window.partitionBy("player_name", "league_id").orderBy("run_at")
    transitions = player_teams.filter("taker = last").withColumns(
        {
            "giver": lag("taker").over(player_window),
            "run_before": lag("run_at").over(player_window),
        }
    )
    transfers = lookup_join(
        transitions.filter("giver <> taker"),
        get_league_runs(rosters),
        ["run_before", *LEAGUE_KEYS],
        "left_semi",
    )
    return transfers.select(*LEAGUE_KEYS, "player_name", "giver", "taker")


def grade_trades(rosters: DataFrame, rankings: DataFrame) -> DataFrame:
    """Return one row per side of each trade, with the net value gained at trade time and as of the latest run.

    A trade is a pair of teams with transfers in both directions in the same run (see `find_player_transfers`).
    A player's value is their projected points minus their position's replacement level, or 0 if either is missing.
    """
    replacement_levels = models.benchmarks(models.filter_owned_players(rankings))
    player_values = join_summary(
        deduplicate_by_name(rankings), replacement_levels, ["run_at", "pos"], "inner"
    )
    player_values = materialize(
        player_values.selectExpr(*NAME, "ppr_projs - ppr_benchmark_ros AS gain_then")
    )
    latest_values = player_values.filter(is_run(get_latest_run(rankings))).selectExpr(
        "player_name", "gain_then AS gain_now"
    )
    transfer_values = lookup_join(
        lookup_join(find_player_transfers(rosters), player_values, NAME),
        latest_values,
        ["player_name"],
    )

    trade_sides = expr("stack(2, taker, giver, true, giver, taker, false)").alias(
        TEAM_KEYS[-1], "partner_team", "receives"
    )
    player_struct = struct("player_name", "gain_then", "gain_now")
    directions = {"received": col("receives"), "sent": ~col("receives")}
    trades = (
        transfer_values.fillna(0.0, ["gain_then", "gain_now"])
        .select("*", trade_sides)
        .groupBy(*TEAM_KEYS, "partner_team")
        .agg(
            *(
                sort_array(collect_list(when(condition, player_struct))).alias(name)
                for name, condition in directions.items()
            )
        )
    )

    def sum_player_values(players_column: str, value_field: str) -> Column:
        """Sum in player name order so that the two sides' floating-point gains cancel exactly."""
        return aggregate(
            players_column, lit(0.0), lambda acc, player: acc + player[value_field]
        )

    return trades.filter("size(received) > 0 AND size(sent) > 0").select(
        *TEAM_KEYS,
        "partner_team",
        *(col(name)["player_name"].alias(name) for name in directions),
        *(
            round_for_report(
                sum_player_values("received", gain) - sum_player_values("sent", gain)
            ).alias(gain)
            for gain in ("gain_then", "gain_now")
        ),
    )
