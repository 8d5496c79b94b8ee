"""Trends in football projections across runs and days."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from draftmill.functions.dates import in_runs
from draftmill.functions.literals import create_local_dataframe
from draftmill.functions.numbers import round_for_report
from draftmill.operators.runs import collect_distinct_values, get_latest_run, list_runs
from draftmill.operators.selection import get_top_n_per_key
from draftmill.operators.snapshots import (
    DATE_COLUMN,
    change_since,
    compute_lagged_totals,
    snapshot_exists,
)
from draftmill.plans.football import models
from draftmill.plans.football.rankings import (
    get_latest_per_day,
    deduplicate_by_id,
    filter_startable,
)
from draftmill.sources.scratch import materialize

RERUN_COMPARED_COLUMNS = (
    "player_team_id",
    "player_position_id",
    "ppr_projs",
    "half_ppr_projs",
)


def _player_window():
    return Window.partitionBy("player_id").orderBy(DATE_COLUMN)


def _get_daily_projections(rankings: DataFrame) -> DataFrame:
    return (
        get_latest_per_day(rankings)
        .dropna(subset="ppr_projs")
        .select("player_id", DATE_COLUMN, "ppr_projs")
    )


def compute_daily_deltas(
    history: DataFrame, lags: Sequence[int] = tuple(models.LAGS.values())
) -> DataFrame:
    """Compute score deltas per player, snapshot date and lag, including players present on only one of the two dates."""
    scores = materialize(
        history.select("player_id", DATE_COLUMN, *models.SCORES.values())
    )
    snapshot_dates = collect_distinct_values(scores, DATE_COLUMN)
    totals = compute_lagged_totals(
        scores.dropna(subset="player_id"),
        "player_id",
        models.SCORES.values(),
        lags,
        snapshot_dates,
    )

    def build_delta_struct(lag: int):
        has_snapshot = snapshot_exists(lag, snapshot_dates)
        return struct(
            lit(lag).alias("lag_days"),
            coalesce("ppr_projs_ros_0", f"ppr_projs_ros_{lag}")
            .isNotNull()
            .alias("on_either_day"),
            has_snapshot.alias("snapshot_exists"),
            *(
                change_since(score, lag, has_snapshot).alias(f"{name}_delta")
                for name, score in models.SCORES.items()
            ),
        )

    deltas = totals.select(
        DATE_COLUMN, "player_id", inline(array(*map(build_delta_struct, lags)))
    ).filter("on_either_day")
    return deltas.select(
        DATE_COLUMN,
        "lag_days",
        "player_id",
        "snapshot_exists",
        "ppr_delta",
        "half_ppr_delta",
    )


def find_top_movers(rankings: DataFrame, count: int = 10) -> DataFrame:
    """Return the largest day-over-day projection increases and decreases per date and position."""
    player_window = _player_window()
    is_consecutive_day = (
        datediff(DATE_COLUMN, F.lag(DATE_COLUMN).over(player_window)) == 1
    )
    change = when(
        is_consecutive_day,
        round_for_report(col("ppr_projs") - F.lag("ppr_projs").over(player_window)),
    )
    movers = filter_startable(
        get_latest_per_day(rankings).withColumn("ppr_change", change)
    ).filter(col("ppr_change") != 0)
    with_direction = movers.withColumn(
        "direction", when(col("ppr_change") > 0, "up").otherwise("down")
    )
    group_keys = [DATE_COLUMN, "pos", "direction"]
    top_movers = get_top_n_per_key(
        with_direction, group_keys, [F.abs("ppr_change").desc(), "player_id"], count
    )
    return top_movers.select(
        *group_keys, "place", "player_id", "player_name", "ppr_change"
    )


def compute_rolling_trend(rankings: DataFrame) -> DataFrame:
    """Compute each player's rolling mean, min and max over seven calendar days, and the drop from the running peak."""
    player_window = Window.partitionBy("player_id").orderBy(unix_date(DATE_COLUMN))
    window_7d = player_window.rangeBetween(-6, Window.currentRow)
    trend = _get_daily_projections(rankings).withColumns(
        {
            "days_seen": F.count("*").over(window_7d).cast("int"),
            "mean_7d": avg("ppr_projs").over(window_7d),
            "low_7d": F.min("ppr_projs").over(window_7d),
            "high_7d": F.max("ppr_projs").over(window_7d),
            "peak": F.max("ppr_projs").over(player_window),
        }
    )
    return trend.withColumn("below_peak", col("peak") - col("ppr_projs"))


def forward_fill_projections(rankings: DataFrame) -> DataFrame:
    """Return one projection per player and calendar day, forward-filling missing days."""
    player_window = _player_window()
    latest_date = lit(get_latest_run(rankings).date())
    intervals = _get_daily_projections(rankings).select(
        "player_id",
        col(DATE_COLUMN).alias("observed_date"),
        "ppr_projs",
        (col("ppr_projs") - F.lag("ppr_projs").over(player_window)).alias("change"),
        coalesce(date_sub(lead(DATE_COLUMN).over(player_window), 1), latest_date).alias(
            "holds_until"
        ),
    )
    day_offsets = sequence(lit(0), datediff("holds_until", "observed_date"))
    return intervals.withColumn("age_days", explode(day_offsets)).select(
        "player_id",
        date_add("observed_date", "age_days").alias(DATE_COLUMN),
        "observed_date",
        "ppr_projs",
        "age_days",
        when(col("age_days") == 0, col("change")).otherwise(0.0).alias("day_change"),
    )


def compute_club_stints(rankings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which a player's club and position were unchanged."""
    player_window = _player_window()
    tracked_fields = struct("team", "pos")
    daily_rankings = get_latest_per_day(rankings).withColumnRenamed(
        "player_team_id", "team"
    )
    flagged = daily_rankings.withColumn(
        "starts_stint",
        ~tracked_fields.eqNullSafe(F.lag(tracked_fields).over(player_window)),
    )
    stints = (
        flagged.withColumn("stint", count_if("starts_stint").over(player_window))
        .groupBy("player_id", "stint", "team", "pos")
        .agg(
            F.min(DATE_COLUMN).alias("valid_from"),
            F.max(DATE_COLUMN).alias("last_seen"),
            F.count("*").cast("int").alias("days_seen"),
        )
    )
    valid_to = lead("valid_from").over(Window.partitionBy("player_id").orderBy("stint"))
    return stints.select(
        "player_id",
        "valid_from",
        valid_to.alias("valid_to"),
        "last_seen",
        "team",
        "pos",
        "days_seen",
    )


def diff_reruns(rankings: DataFrame) -> DataFrame:
    """Return the records each run added, removed or changed since the previous run on the same day."""
    reruns = [
        pair
        for pair in pairwise(list_runs(rankings))
        if pair[0].date() == pair[1].date()
    ]
    run_pairs = create_local_dataframe(
        rankings.sparkSession,
        reruns,
        "previous_run_at timestamp_ntz, run_at timestamp_ntz",
    )
    states = deduplicate_by_id(
        rankings.filter(in_runs({run for pair in reruns for run in pair}))
    ).select("run_at", "player_id", struct(*RERUN_COMPARED_COLUMNS).alias("state"))
    before = states.toDF("previous_run_at", "player_id", "old").join(
        run_pairs, "previous_run_at"
    )
    after = states.toDF("run_at", "player_id", "new").join(run_pairs, "run_at")
    join_keys = ["run_at", "previous_run_at", "player_id"]
    old, new = col("old"), col("new")
    changed_columns = concat_ws(
        ",", *(when(~old[c].eqNullSafe(new[c]), c) for c in RERUN_COMPARED_COLUMNS)
    )
    return (
        before.join(after, join_keys, "full")
        .filter(~old.eqNullSafe(new))
        .select(
            *join_keys,
            when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("change_type"),
            when(old.isNotNull() & new.isNotNull(), changed_columns).alias(
                "changed_columns"
            ),
            old["ppr_projs"].alias("old_ppr"),
            new["ppr_projs"].alias("new_ppr"),
        )
    )
