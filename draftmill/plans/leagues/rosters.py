"""Fantasy roster membership, roster moves and player ownership metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lag,
    lead,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from draftmill.functions.dates import run_day
from draftmill.functions.numbers import round_for_report
from draftmill.operators.frequent_pairs import find_frequent_pairs
from draftmill.operators.graphs import hub_pagerank
from draftmill.operators.joins import join_summary, lookup_join
from draftmill.plans.football.rankings import deduplicate_by_name
from draftmill.sources.scratch import materialize
from draftmill.sources.warehouse import PartitionedTable

LEAGUE_KEYS = ["run_at", "league_id"]
TEAM_KEYS = [*LEAGUE_KEYS, "fantasy_team_name"]
NAME = ["run_at", "player_name"]

# Distinct-count columns for the reach report, and the HLL precision that keeps the standard error below 1%.
REACH_MEASURES = {
    "leagues": "league_id",
    "owners": "owner_name",
    "players": "player_name",
}
_HLL_LG_CONFIG_K = 14


def _select_non_null_entries(rosters: DataFrame) -> DataFrame:
    return rosters.select(*TEAM_KEYS, "player_name").dropna()


def get_distinct_entries(rosters: DataFrame) -> DataFrame:
    """Return the distinct non-null combinations of run, league, team name and player name."""
    return _select_non_null_entries(rosters).distinct()


def get_league_runs(rosters: DataFrame) -> DataFrame:
    """Return each league's distinct runs with its previous (`run_before`) and next (`run_after`) run."""
    league_window = Window.partitionBy("league_id").orderBy("run_at")
    return (
        rosters.select(*LEAGUE_KEYS)
        .distinct()
        .withColumns(
            {
                "run_before": lag("run_at").over(league_window),
                "run_after": lead("run_at").over(league_window),
            }
        )
    )


def detect_roster_moves(rosters: DataFrame) -> DataFrame:
    """Detect adds, drops and transfers between each league's consecutive runs."""
    # Emit each entry twice: as the current state for its own run and as the previous state for the next run.
    comparison_sides = expr(
        "stack(2, run_at, run_before, true, run_after, run_at, false)"
    )
    stacked_entries = lookup_join(
        _select_non_null_entries(rosters), get_league_runs(rosters), LEAGUE_KEYS
    ).select(
        comparison_sides.alias("run_at", "previous_run_at", "is_later"),
        "league_id",
        "fantasy_team_name",
        "player_name",
    )
    comparison_keys = ["run_at", "previous_run_at", "league_id"]
    team_membership = materialize(
        stacked_entries.dropna()
        .groupBy(*comparison_keys, "fantasy_team_name", "player_name")
        .agg(F.max("is_later").alias("holds"), F.max(~col("is_later")).alias("held"))
    )
    league_membership = team_membership.groupBy(*LEAGUE_KEYS, "player_name").agg(
        F.max("holds").alias("any_holds"), F.max("held").alias("any_held")
    )
    adds_and_drops = league_membership.filter("any_holds <> any_held")
    is_transfer = col("any_holds").isNull()
    inbound_type = when(is_transfer, "transfer_in").otherwise("add")
    outbound_type = when(is_transfer, "transfer_out").otherwise("drop")
    return lookup_join(
        team_membership.filter("holds <> held"),
        adds_and_drops,
        [*LEAGUE_KEYS, "player_name"],
    ).select(
        *comparison_keys,
        "fantasy_team_name",
        "player_name",
        when(col("holds"), inbound_type).otherwise(outbound_type).alias("move_type"),
    )


def compute_preference_rank(roster_moves: DataFrame) -> DataFrame:
    """Run PageRank on a graph with an edge from each player a team drops to each player it adds in the same run."""
    adds_and_drops = roster_moves.filter(col("move_type").isin("add", "drop")).select(
        *TEAM_KEYS,
        col("player_name").alias("node"),
        (col("move_type") == "add").alias("is_target"),
    )
    ranked = hub_pagerank(materialize(adds_and_drops), TEAM_KEYS)
    return ranked.toDF("player_name", "preferred_count", "replaced_count", "score")


def compute_roster_share(rosters: DataFrame, rankings: DataFrame) -> DataFrame:
    """Compare the share of leagues that roster each player in a run with the ownership reported in the rankings."""
    roster_counts = (
        rosters.dropna(subset="player_name")
        .groupBy(*NAME, "league_id")
        .agg(count_distinct("fantasy_team_name").alias("teams"))
        .groupBy(*NAME)
        .agg(F.count("*").alias("leagues"), F.sum("teams").alias("teams"))
    )
    reported_ownership = deduplicate_by_name(rankings).select(
        *NAME, col("player_owned_avg").alias("reported_pct")
    )
    players = roster_counts.join(reported_ownership, NAME, "full").fillna(
        0, ["leagues", "teams"]
    )
    league_counts = rosters.groupBy("run_at").agg(
        count_distinct("league_id").alias("all_leagues")
    )
    rostered_pct = 100 * col("leagues") / col("all_leagues")
    return join_summary(players, league_counts, ["run_at"], "inner").select(
        *NAME,
        "leagues",
        "teams",
        rostered_pct.alias("rostered_pct"),
        "reported_pct",
        round_for_report(rostered_pct - col("reported_pct")).alias("gap_pct"),
    )


def find_teammate_pairs(rosters: DataFrame, min_teams: int = 3) -> DataFrame:
    """Find player pairs that co-occur on at least `min_teams` teams in a run, with their lift."""
    entries = materialize(
        get_distinct_entries(rosters).withColumnRenamed("player_name", "item")
    )
    pairs = find_frequent_pairs(
        entries, "run_at", ["league_id", "fantasy_team_name"], min_teams
    )
    team_counts = (
        entries.select(*TEAM_KEYS)
        .distinct()
        .groupBy("run_at")
        .agg(F.count("*").alias("all_teams"))
    )
    return join_summary(pairs, team_counts, ["run_at"]).selectExpr(
        "run_at",
        "a AS player_a",
        "b AS player_b",
        "baskets_both AS teams_both",
        "baskets_a AS teams_a",
        "baskets_b AS teams_b",
        "double(baskets_both) * all_teams / (double(baskets_a) * baskets_b) AS lift",
    )


def find_most_rostered(rosters: DataFrame, count: int = 100) -> DataFrame:
    """Return the `count` player names with the most roster rows.

    Map-side aggregation already reduces the table to one counter per name and task, as a sketch would, so
    the estimates are exact counts.
    """
    row_counts = (
        rosters.dropna(subset="player_name")
        .groupBy("player_name")
        .agg(F.count("*").alias("estimated_rows"))
    )
    top_players = row_counts.orderBy(desc("estimated_rows"), "player_name").limit(count)
    collected = top_players.agg(
        sort_array(collect_list(struct(-col("estimated_rows"), "*"))).alias("top")
    )
    ranked = collected.select(posexplode("top").alias("index", "entry"))
    return ranked.selectExpr(
        "index + 1 AS place", "entry.player_name", "entry.estimated_rows"
    )


def store_reach_sketches(rosters: DataFrame, sketch_table: PartitionedTable) -> None:
    """Write one HyperLogLog sketch per measure for each date in `rosters`, leaving other partitions unchanged."""
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    hashed = {
        name: when(isnotnull(column), xxhash64(column))
        for name, column in REACH_MEASURES.items()
    }
    sketch_table.overwrite(
        rosters.groupBy(run_day().alias("load_date")).agg(
            *(
                hll_sketch_agg(value, _HLL_LG_CONFIG_K).alias(name)
                for name, value in hashed.items()
            )
        )
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct leagues, owners and players using only the daily sketches."""
    cumulative_window = Window.partitionBy("measure").orderBy("load_date")
    return sketches.unpivot(
        "load_date", list(REACH_MEASURES), "measure", "sketch"
    ).select(
        "load_date",
        "measure",
        hll_sketch_estimate("sketch").alias("day_estimate"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "to_date_estimate"
        ),
    )
