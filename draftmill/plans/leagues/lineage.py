"""Entity resolution for fantasy teams, which the roster feed identifies only by a name that owners can change."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    struct,
    when,
    xxhash64,
)

from draftmill.operators.graphs import connected_components
from draftmill.operators.joins import lookup_join
from draftmill.operators.ordering import with_row_number
from draftmill.plans.leagues.rosters import LEAGUE_KEYS, TEAM_KEYS, get_league_runs
from draftmill.sources.scratch import materialize, stores_result

_MATCH_SIDE_KEYS = [*LEAGUE_KEYS, "is_new"]


def build_team_lineage(rosters: DataFrame) -> DataFrame:
    """Return each team per run with its previous name, its lineage's first run and name, and a running rename count.

    A team is matched by name to the league's previous run. Otherwise, it is matched to a team whose name
    disappeared if their rosters have a Jaccard similarity above 0.5 and neither has another such match.
    """
    entries = rosters.select(*TEAM_KEYS, "player_name").dropna()
    teams = materialize(
        _with_stints(
            lookup_join(
                entries.select(*TEAM_KEYS).distinct(),
                get_league_runs(rosters),
                LEAGUE_KEYS,
            )
        )
    )
    boundary_entries = lookup_join(
        entries, teams.filter("appears OR vanishes"), TEAM_KEYS, "inner"
    )
    match_sides = expr(
        "stack(2, if(appears, run_at, NULL), true, if(vanishes, run_after, NULL), false)"
    )
    unmatched_entries = boundary_entries.select(
        match_sides.alias("run_at", "is_new"),
        "league_id",
        col(TEAM_KEYS[-1]).alias("team"),
        "player_name",
    )
    renames = _detect_renames(materialize(unmatched_entries.dropna().distinct()))

    # A lineage is a connected component of stints linked by renames. Its minimum stint is the earliest one.
    with_old_names = lookup_join(teams, renames, TEAM_KEYS)
    previous_teams = teams.selectExpr(
        "run_after AS run_at", "league_id", f"{TEAM_KEYS[-1]} AS old_name", "stint AS b"
    )
    edges = with_old_names.join(previous_teams, [*LEAGUE_KEYS, "old_name"]).selectExpr(
        "stint AS a", "b"
    )
    lineage = lookup_join(
        with_old_names, connected_components(edges).toDF("stint", "first"), ["stint"]
    )
    lineage = lineage.withColumn("first", coalesce("first", "stint"))
    return lineage.select(
        *TEAM_KEYS,
        expr("if(stint.since < run_at, fantasy_team_name, old_name) AS previous_name"),
        col("first.since").alias("first_run_at"),
        col("first.name").alias("first_name"),
        count("old_name")
        .over(Window.partitionBy("first").orderBy("run_at"))
        .cast("int")
        .alias("renames"),
    )


def _with_stints(teams: DataFrame) -> DataFrame:
    """Add each team's `stint` (consecutive runs under one name) and its `appears` and `vanishes` boundary flags."""
    team_window = Window.partitionBy(TEAM_KEYS[-1], "league_id").orderBy("run_at")
    in_previous_run = coalesce(
        lag("run_at").over(team_window) == col("run_before"), lit(False)
    )
    in_next_run = coalesce(
        lead("run_at").over(team_window) == col("run_after"), lit(False)
    )
    flagged = teams.withColumns(
        {
            "since": when(~in_previous_run, col("run_at")),
            "appears": ~in_previous_run & isnotnull("run_before"),
            "vanishes": ~in_next_run & isnotnull("run_after"),
        }
    )
    flagged = flagged.withColumn("since", F.max("since").over(team_window))
    return flagged.withColumn(
        "stint", struct("since", "league_id", col(TEAM_KEYS[-1]).alias("name"))
    ).drop("since")


@stores_result
def _detect_renames(loose: DataFrame) -> DataFrame:
    """Find each renamed team's `old_name`, given the roster entries of teams that appeared or disappeared in a run.

    Identical rosters are deduplicated before comparison. Candidate pairs come from prefix filtering: a match
    must share a player in the less frequent half of both rosters, so star players rostered by every team in
    an open league do not generate pairs.
    """
    roster_keys = [*_MATCH_SIDE_KEYS, "team"]
    player_keys = [*LEAGUE_KEYS, "player_name"]
    fingerprints = loose.groupBy(*roster_keys).agg(
        count("*").alias("size"), bit_xor(xxhash64("player_name")).alias("digest")
    )
    distinct_rosters = fingerprints.groupBy(*_MATCH_SIDE_KEYS, "size", "digest").agg(
        F.min("team").alias("team"), count("*").alias("alike")
    )
    entries = materialize(
        lookup_join(loose, distinct_rosters.drop("digest"), roster_keys, "inner")
    )
    entries = lookup_join(entries, entries.groupBy(*player_keys).count(), player_keys)
    entries = with_row_number(entries, roster_keys, ["count", "player_name"], "place")

    def select_side(df: DataFrame, side: str) -> DataFrame:
        side_entries = df.filter(col("is_new") == (side == "new"))
        return side_entries.selectExpr(
            *player_keys,
            f"team AS {side}_name",
            f"size AS {side}_size",
            f"alike AS {side}_alike",
        )

    prefixes = entries.filter("2 * place <= size + 1")
    candidates = (
        select_side(prefixes, "new")
        .join(select_side(prefixes, "old"), player_keys)
        .drop("player_name")
        .distinct()
    )
    overlaps = candidates.join(
        select_side(entries, "new").select(*player_keys, "new_name"),
        [*LEAGUE_KEYS, "new_name"],
    )
    overlaps = (
        overlaps.join(
            select_side(entries, "old"), [*player_keys, "old_name"], "left_semi"
        )
        .groupBy(candidates.columns)
        .count()
    )
    matches = unique_matches = materialize(
        overlaps.filter("3 * count > new_size + old_size")
    )
    for this_side, other_side in (("new", "old"), ("old", "new")):
        keys = [*LEAGUE_KEYS, f"{this_side}_name"]
        match_counts = matches.groupBy(*keys).agg(
            F.sum(f"{other_side}_alike").alias("partners")
        )
        unique_matches = lookup_join(
            unique_matches, match_counts.filter("partners = 1"), keys, "left_semi"
        )
    return unique_matches.select(
        *LEAGUE_KEYS, col("new_name").alias(TEAM_KEYS[-1]), "old_name"
    )
