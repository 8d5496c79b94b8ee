"""Per-league replacement levels, standings, lineups and free agents, derived from the rankings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    get,
    lit,
    row_number,
)

from draftmill.functions.literals import typed_literal
from draftmill.functions.numbers import round_for_report, sum_or_zero
from draftmill.operators.free_places import first_free_places
from draftmill.operators.joins import join_summary, lookup_join
from draftmill.operators.ordering import dense_places, with_ranks, with_row_number
from draftmill.operators.selection import first_per_key, get_top_n_per_key
from draftmill.plans.football import models
from draftmill.plans.football.rankings import (
    deduplicate_by_id,
    deduplicate_by_name,
    filter_startable,
)
from draftmill.plans.leagues.rosters import (
    LEAGUE_KEYS,
    NAME,
    TEAM_KEYS,
    get_distinct_entries,
)
from draftmill.sources.scratch import materialize

# Lineup slots by position. Each lineup also has one FLEX slot for a player at a FLEX-eligible position.
LINEUP_SLOTS = {"QB": ["QB"], "RB": ["RB1", "RB2"], "WR": ["WR1", "WR2"], "TE": ["TE"]}

# Number of players above replacement level in each pool, per team in a league.
STARTERS_PER_TEAM = {"QB": 1, "RB": 2, "WR": 2, "TE": 1, "FLEX": 5}


def get_startable_entries(rosters: DataFrame, rankings: DataFrame) -> DataFrame:
    """Return the roster entries that have a projection and a lineup position, adding `pos` and `ppr_projs`."""
    projections = filter_startable(deduplicate_by_name(rankings)).select(
        *NAME, "pos", "ppr_projs"
    )
    return lookup_join(get_distinct_entries(rosters), projections, NAME, "inner")


def compute_league_replacement_levels(
    rosters: DataFrame, rankings: DataFrame
) -> DataFrame:
    """Compute each league's replacement levels, using rank cutoffs based on its team count."""
    team_counts = rosters.groupBy(*LEAGUE_KEYS).agg(
        count_distinct("fantasy_team_name").alias("team_count")
    )
    pools = explode(typed_literal(STARTERS_PER_TEAM, "map<string, int>")).alias(
        "pos", "starters"
    )
    cutoffs = team_counts.select("*", pools).selectExpr(
        *LEAGUE_KEYS, "pos", "team_count", "starters * team_count + 1 AS cutoff"
    )
    ranked = dense_places(
        models.pooled(models.filter_owned_players(rankings)),
        ["run_at", "pool"],
        "ppr_projs_ros",
    )
    levels = ranked.selectExpr(
        "run_at", "pool AS pos", "place AS cutoff", "ppr_projs_ros AS ppr_level"
    )
    return lookup_join(cutoffs, levels, ["run_at", "pos", "cutoff"])


def compute_standings(rosters: DataFrame, rankings: DataFrame) -> DataFrame:
    """Rank each league's teams by total projected points and report their total value over replacement."""
    replacement_levels = models.benchmarks(models.filter_owned_players(rankings))
    player_values = join_summary(
        deduplicate_by_name(rankings), replacement_levels, ["run_at", "pos"]
    ).selectExpr(*NAME, "ppr_projs", "ppr_projs - ppr_benchmark_ros AS vor")
    totals = (
        lookup_join(get_distinct_entries(rosters), player_values, NAME)
        .groupBy(*TEAM_KEYS)
        .agg(
            F.count("*").alias("players"),
            F.count("ppr_projs").alias("ranked_players"),
            round_for_report(sum_or_zero("ppr_projs")).alias("total_ppr"),
            round_for_report(sum_or_zero("vor")).alias("total_vor"),
        )
    )
    return with_ranks(
        materialize(totals), LEAGUE_KEYS, {"standing": col("total_ppr")}, "competition"
    )


def select_starting_lineups(rosters: DataFrame, rankings: DataFrame) -> DataFrame:
    """Select each team's highest-projected lineup, with one row per filled slot."""
    sort_order = [desc("ppr_projs"), "player_name"]
    max_per_position = max(map(len, LINEUP_SLOTS.values())) + 1
    candidates = get_top_n_per_key(
        get_startable_entries(rosters, rankings),
        ["pos", *TEAM_KEYS],
        sort_order,
        max_per_position,
    )
    slots = typed_literal(LINEUP_SLOTS, "map<string, array<string>>")
    assignments = candidates.withColumn(
        "slot", get(slots[col("pos")], col("place") - 1)
    )
    assignments = assignments.filter(
        col("slot").isNotNull() | col("pos").isin(*models.FLEX_POSITIONS)
    )
    is_starter = (
        row_number().over(Window.partitionBy(*TEAM_KEYS, "slot").orderBy(*sort_order))
        == 1
    )
    lineups = (
        assignments.fillna({"slot": "FLEX"})
        .withColumn("starts", is_starter)
        .filter("starts")
    )
    return lineups.select(*TEAM_KEYS, "slot", "player_name", "pos", "ppr_projs")


def find_best_free_agents(
    rosters: DataFrame, rankings: DataFrame, count: int = 5
) -> DataFrame:
    """Return the top `count` unrostered players per league and position, matching rosters by player name.

    Players are ranked once per run, so each league only needs the ranks of its rostered players.
    """
    ranking_keys = ["run_at", "pos"]
    group_keys = ["pos", *LEAGUE_KEYS]
    candidates = (
        filter_startable(deduplicate_by_id(rankings))
        .select(*ranking_keys, "player_id", "player_name", "ppr_projs")
        .dropna()
    )
    sort_order = [desc("ppr_projs"), "player_id"]
    # Players who share a name are either all available or all rostered, so only the top `count` per name can qualify.
    top_per_name = get_top_n_per_key(
        candidates, [*ranking_keys, "player_name"], sort_order, count
    ).drop("place")
    ranked = with_row_number(top_per_name, ranking_keys, sort_order, "place")
    rostered_names = rosters.select(*LEAGUE_KEYS, "player_name").distinct()
    rostered_ranks = lookup_join(
        rostered_names, ranked.select(*NAME, "pos", "place"), NAME, "inner"
    )
    league_positions = (
        rosters.select(*LEAGUE_KEYS)
        .distinct()
        .withColumn("pos", explode(lit(list(models.POSITIONS))))
    )
    free_agents = lookup_join(
        first_free_places(league_positions, rostered_ranks, group_keys, count),
        ranked,
        [*ranking_keys, "place"],
        "inner",
    )
    return free_agents.selectExpr(
        *LEAGUE_KEYS, "pos", "choice AS place", "player_id", "player_name", "ppr_projs"
    )


def find_best_upgrades(
    lineups: DataFrame, rosters: DataFrame, rankings: DataFrame
) -> DataFrame:
    """Find the free agent who adds the most points to each team's lineup, and the `slot` of the benched starter.

    A free agent replaces the weakest starter at their position or FLEX; an empty slot counts as 0 points. Only
    a league's top free agent at each position can qualify. Teams with no upgrade are omitted.
    """
    flex_slots = {
        pos: ["FLEX"] if pos in models.FLEX_POSITIONS else [] for pos in LINEUP_SLOTS
    }
    eligible_slots = typed_literal(
        {pos: slots + flex_slots[pos] for pos, slots in LINEUP_SLOTS.items()},
        "map<string, array<string>>",
    )
    free_agents = find_best_free_agents(rosters, rankings, count=1).withColumn(
        "slot", explode(eligible_slots[col("pos")])
    )
    candidates = lookup_join(
        get_distinct_entries(rosters).select(*TEAM_KEYS).distinct(),
        free_agents,
        LEAGUE_KEYS,
        "inner",
    )
    starters = lineups.selectExpr(
        *TEAM_KEYS, "slot", "player_name AS benched_player", "ppr_projs AS benched_ppr"
    )
    gain = round_for_report(col("ppr_projs") - coalesce("benched_ppr", lit(0)))
    upgrades = (
        candidates.join(starters, [*TEAM_KEYS, "slot"], "left")
        .withColumn("ppr_gain", gain)
        .filter("ppr_gain > 0")
    )
    best_upgrades = first_per_key(
        upgrades, TEAM_KEYS, [desc("ppr_gain"), "player_id", "slot"]
    )
    return best_upgrades.select(
        *TEAM_KEYS,
        "player_id",
        "player_name",
        "pos",
        "slot",
        "benched_player",
        "ppr_gain"
    )
