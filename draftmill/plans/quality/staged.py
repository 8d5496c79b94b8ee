"""Data quality checks for the staged tables and the models built from them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    greatest,
    lit,
    struct,
    try_divide,
    when,
)

from draftmill.functions.numbers import printed_number, sum_or_zero, whole_number
from draftmill.operators import checks
from draftmill.operators.joins import aggregate_membership_flags
from draftmill.operators.levels import explode_pools
from draftmill.operators.selection import union_by_name
from draftmill.plans.build import ModelBuild
from draftmill.plans.feeds.stat_lines import drop_header_rows
from draftmill.schemas import BASKETBALL_LISTS, BASKETBALL_POSITIONS
from draftmill.sources.registry import Registry

# The column that should identify a player within one load of each table.
PLAYER_KEYS = {
    "basketball_projections": "player",
    "basketball_stats": "player",
    "football_projections": "player_name",
    "football_rankings": "player_id",
}

# The columns that the models depend on.
REQUIRED_COLUMNS = {
    "basketball_projections": [
        "player",
        "pts",
        "reb",
        "ast",
        "blk",
        "stl",
        "fg_pct",
        "ft_pct",
        "fg3m",
        "tov",
    ],
    "basketball_stats": ["player", "fga", "fta"],
    "football_rankings": [
        "player_id",
        "player_name",
        "player_position_id",
        "player_owned_avg",
        "ppr_projs",
        "half_ppr_projs",
    ],
    "league_rosters": ["fantasy_team_name", "player_name"],
}

# Maps each staged table in the registry to its endpoint. None means the row's `endpoint` column is used.
REGISTERED_TABLES = {
    "basketball_projections": None,
    "basketball_stats": "stats",
    "football_projections": None,
    "league_rosters": "league",
}

# The team code that marks a traded player's season total row.
SEASON_TOTAL = "TOT"


def find_duplicate_players(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find duplicate player keys within each load. A basketball player may appear once per list."""

    def select_keys(name: str) -> DataFrame:
        return tables[name].select(
            lit(name).alias("table_name"),
            "run_at",
            (col("endpoint") if name == "basketball_projections" else lit("all")).alias(
                "list_name"
            ),
            col(PLAYER_KEYS[name]).cast("string").alias("key_value"),
            "row_id",
        )

    keys_df = union_by_name(map(select_keys, tables))
    return checks.find_duplicate_keys(
        keys_df, ["table_name", "run_at", "list_name"], "key_value", "row_id"
    )


def count_required_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count nulls in each load's required columns."""
    return union_by_name(
        checks.check_not_null(
            df.withColumn("table_name", lit(name)),
            ["table_name", "run_at"],
            REQUIRED_COLUMNS[name],
        )
        for name, df in tables.items()
    )


def overlong_values(tables: Mapping[str, DataFrame], registry: Registry) -> DataFrame:
    """Check each string column's maximum length against its registered width, per load."""

    def check_table_widths(name: str) -> DataFrame:
        endpoint = (
            lit(REGISTERED_TABLES[name]) if REGISTERED_TABLES[name] else col("endpoint")
        )
        df = tables[name].withColumns({"table_name": lit(name), "endpoint": endpoint})
        return checks.check_text_widths(
            df, ["table_name", "run_at", "endpoint"], registry.width_limits(df)
        )

    return union_by_name(map(check_table_widths, tables))


def run_model_tests(build: ModelBuild) -> DataFrame:
    """Test a sport's stored models for unique players and position pools, and non-null keys and benchmarks."""
    key = build.history_key
    benchmarks = build.read("benchmarks").drop("run_at")
    results_by_model = {
        "players": checks.run_column_tests(
            build.read("players"), not_null=[key], unique=key
        ),
        "history": checks.run_column_tests(build.read("history"), not_null=[key]),
        "benchmarks": checks.run_column_tests(
            benchmarks, not_null=benchmarks.columns, unique="pos"
        ),
        "valuations": checks.run_column_tests(
            build.read("valuations"), not_null=[key], unique=key
        ),
    }
    return union_by_name(
        results.select(lit(f"{build.namespace}_{model}").alias("model"), "*")
        for model, results in results_by_model.items()
    )


def find_list_conflicts(projections: DataFrame) -> DataFrame:
    """Find basketball players whose position lists conflict with each other or with the overall list."""
    valid_df = projections.dropna(subset="player")
    flags = aggregate_membership_flags(
        valid_df,
        ["run_at", "player"],
        "endpoint",
        {name: name for name in BASKETBALL_LISTS},
    )
    any_position = greatest(*BASKETBALL_POSITIONS)
    conflict_conditions = {
        "no_position": col("overall") > any_position,
        "not_in_overall": col("overall") < any_position,
        "guard_mismatch": col("g") != greatest("pg", "sg"),
        "forward_mismatch": col("f") != greatest("sf", "pf"),
    }
    listed_on = concat_ws(
        ",", *(when(col(name) == 1, name) for name in BASKETBALL_LISTS)
    )
    conflicts = explode_pools(flags, conflict_conditions, "conflict_type")
    return conflicts.select(
        "run_at", "player", "conflict_type", listed_on.alias("listed_on")
    )


def reconcile_traded_totals(sheets: DataFrame) -> DataFrame:
    """Compare each traded player's season total with the aggregate of the per-team rows dropped during cleaning."""
    raw_df = drop_header_rows(sheets).select(
        "row_id", "season", "player", "tm", "g", "pts"
    )
    typed_df = (
        raw_df.dropna(subset="player")
        .distinct()
        .withColumns(
            {
                "g": whole_number(printed_number(col("g"))),
                "pts": printed_number(col("pts")),
            }
        )
    )
    is_total = col("tm").eqNullSafe(SEASON_TOTAL)
    club_games = when(~is_total, col("g"))
    weight = when(col("pts").isNotNull(), club_games)
    player_seasons = typed_df.groupBy("season", "player").agg(
        F.min(when(is_total, struct("row_id", "g", "pts"))).alias("total"),
        count_if(~is_total).alias("club_rows"),
        sum_or_zero(club_games).alias("club_games"),
        try_divide(F.sum(weight * col("pts")), F.sum(weight)).alias("club_pts"),
    )
    return player_seasons.dropna(subset="total").selectExpr(
        "season",
        "player",
        "total.g AS total_games",
        "total.pts AS total_pts",
        "club_rows",
        "club_games",
        "club_pts",
        "total.g <=> club_games AS games_agree",
    )
