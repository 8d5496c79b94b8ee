"""Maintain a history of daily snapshots and compute deltas against earlier days."""

from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_add, explode, expr, lit, when

from draftmill.functions.dates import in_runs, run_day
from draftmill.operators.joins import lookup_join
from draftmill.operators.runs import collect_distinct_values
from draftmill.operators.selection import get_latest_per_key
from draftmill.sources.scratch import materialize
from draftmill.sources.warehouse import PartitionedTable

DATE_COLUMN = "projection_date"

# Maps each delta column name to its score column and lag in calendar days.
Deltas = Mapping[str, tuple[str, int]]


def with_snapshot_date(df: DataFrame) -> DataFrame:
    """Replace `run_at` with the snapshot date."""
    return df.withColumn(DATE_COLUMN, run_day()).drop("run_at")


def build_daily_snapshots(
    df: DataFrame, key: str, runs: Collection[datetime]
) -> DataFrame:
    """Build the history as if the runs were applied in order, keeping each key's rows from its latest run per day.

    Only days with multiple runs need a join.
    """
    runs_per_day = Counter(run.date() for run in runs)
    same_day_runs = [run for run in runs if runs_per_day[run.date()] > 1]
    snapshots = with_snapshot_date(
        df.filter(in_runs(run for run in runs if run not in same_day_runs))
    )
    if not same_day_runs:
        return snapshots
    reruns_df = materialize(
        df.filter(in_runs(same_day_runs)).withColumn(DATE_COLUMN, run_day())
    )
    return snapshots.unionByName(
        get_latest_per_key(reruns_df, [DATE_COLUMN, key], "run_at").drop("run_at")
    )


def merge_snapshots(
    history: PartitionedTable, snapshots: DataFrame, key: str, days: Collection[date]
) -> DataFrame:
    """Return the snapshots merged with the stored rows for `days`, replacing rows with the same key and day.

    Keys missing from a rerun keep their existing rows.
    """
    if not (stored_days := history.stored(days)):
        return snapshots
    updated_keys_df = (
        snapshots.filter(col(DATE_COLUMN).isin(stored_days))
        .select(DATE_COLUMN, key)
        .distinct()
    )
    return snapshots.unionByName(
        lookup_join(
            history.read(stored_days),
            updated_keys_df,
            [DATE_COLUMN, key],
            "left_anti",
            nulls_match=True,
        )
    )


def upsert_snapshots(
    history: PartitionedTable, snapshots: DataFrame, key: str, days: Collection[date]
) -> None:
    """Overwrite the given days with the result of `merge_snapshots`. Other partitions are not read or written."""
    history.overwrite(merge_snapshots(history, snapshots, key, days))


def diff_snapshots(
    before_df: DataFrame, after_df: DataFrame, key: str, score_col: str
) -> DataFrame:
    """Return the days and keys that differ between two history versions, with row counts and score totals for each."""
    combined_df = before_df.withColumn("_after", lit(False)).unionByName(
        after_df.withColumn("_after", lit(True))
    )
    presence_df = combined_df.groupBy(before_df.columns).agg(
        F.max(~col("_after")).alias("_before"), F.max("_after").alias("_after")
    )
    presence_flags = {"before": col("_before"), "after": col("_after")}
    diff_df = presence_df.groupBy(DATE_COLUMN, key).agg(
        F.max(presence_flags["before"] != presence_flags["after"]).alias("_differs"),
        *(
            count_if(is_present).alias(f"rows_{state}")
            for state, is_present in presence_flags.items()
        ),
        *(
            F.sum(when(is_present, col(score_col))).alias(f"pts_{state}")
            for state, is_present in presence_flags.items()
        ),
    )
    return diff_df.filter("_differs").drop("_differs")


def get_lookback_days(days: Collection[date], deltas: Deltas) -> list[date]:
    """Return the snapshot dates needed to compute deltas for `days`, including `days` themselves."""
    return sorted(
        {*days, *(day - timedelta(lag) for day in days for _, lag in deltas.values())}
    )


def compute_lagged_totals(
    history: DataFrame,
    key: str,
    metrics: Collection[str],
    lags: Sequence[int],
    days: Collection[date],
) -> DataFrame:
    """Sum each metric from `lag` days earlier as `<metric>_<lag>`, per key and day in `days`, including lag 0.

    Null scores count as 0, and a total is null if the key has no rows. Each history row is exploded to the
    dates that depend on it, so a single aggregation covers all lags and days.
    """
    offsets = [0, *lags]
    shifted_df = (
        history.select(key, DATE_COLUMN, *metrics, explode(lit(offsets)).alias("lag"))
        .withColumn(DATE_COLUMN, date_add(DATE_COLUMN, "lag"))
        .filter(col(DATE_COLUMN).isin(list(days)))
    )
    return shifted_df.groupBy(key, DATE_COLUMN).agg(
        *(
            expr(
                f"sum(coalesce({metric}, 0)) FILTER (WHERE lag = {lag}) AS {metric}_{lag}"
            )
            for metric in metrics
            for lag in offsets
        )
    )


def snapshot_exists(lag: int, snapshot_days: Collection[date]) -> Column:
    """Check whether any key has a snapshot `lag` days before the row's date."""
    return col(DATE_COLUMN).isin([day + timedelta(lag) for day in snapshot_days])


def change_since(metric: str, lag: int, has_snapshot: Column) -> Column:
    """Subtract the lagged total from the current one. Missing keys count as 0; a missing snapshot gives a delta of 0."""
    delta = expr(f"coalesce({metric}_0, 0) - coalesce({metric}_{lag}, 0)")
    return when(has_snapshot, delta).otherwise(0.0)


def with_deltas(
    df: DataFrame, history: DataFrame, key: str, deltas: Deltas, days: Collection[date]
) -> DataFrame:
    """Add delta columns to rows dated on `days`, reading only the required history partitions."""
    metrics = sorted({metric for metric, _ in deltas.values()})
    lags = sorted({lag for _, lag in deltas.values()})
    lookback_df = history.filter(col(DATE_COLUMN).isin(get_lookback_days(days, deltas)))
    snapshot_days = collect_distinct_values(lookback_df, DATE_COLUMN)
    has_snapshot = {lag: snapshot_exists(lag, snapshot_days) for lag in lags}
    deltas_df = compute_lagged_totals(lookback_df, key, metrics, lags, days).select(
        key,
        DATE_COLUMN,
        *(
            change_since(metric, lag, has_snapshot[lag]).alias(name)
            for name, (metric, lag) in deltas.items()
        ),
    )
    return lookup_join(df, deltas_df, [DATE_COLUMN, key])
