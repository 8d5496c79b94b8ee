"""Helpers for listing a table's runs and days. These grow only with time, so jobs can collect them for planning."""

from collections.abc import Collection, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, struct, when

from draftmill.functions.dates import EPOCH
from draftmill.operators.selection import union_by_name

MAX_CALENDAR_ENTRIES = 100_000


def collect_distinct_values(df: DataFrame, column: Column | str) -> list:
    """Collect the sorted, distinct non-null values of a low-cardinality column, such as a date or partition key."""
    distinct_df = df.select(column).dropna().distinct()
    rows = distinct_df.orderBy(distinct_df.columns).take(MAX_CALENDAR_ENTRIES + 1)
    if len(rows) > MAX_CALENDAR_ENTRIES:
        raise ValueError(
            f"{distinct_df.columns[0]} has more than {MAX_CALENDAR_ENTRIES} distinct values"
        )
    return [row[0] for row in rows]


def list_runs(df: DataFrame) -> list[datetime]:
    """Return the table's run timestamps, oldest first."""
    return collect_distinct_values(df, "run_at")


def get_latest_run(df: DataFrame) -> datetime:
    """Return the latest run timestamp. For an empty table, return the epoch, which matches no rows."""
    return df.agg(F.max("run_at")).first()[0] or EPOCH


def get_latest_run_per_day(runs: list[datetime]) -> dict[date, datetime]:
    """Map each day to its latest run."""
    return {run_at.date(): run_at for run_at in sorted(runs)}


def compute_arrival_fingerprints(sources: Sequence[DataFrame]) -> dict[datetime, str]:
    """Fingerprint each run of the first source, oldest first, to detect newly arrived rows in any source.

    A fingerprint contains each source's row count and latest `arrived_at` for the run. No other column is read.
    """
    combined_df = union_by_name(
        df.select("run_at", "arrived_at", lit(i).alias("source"))
        for i, df in enumerate(sources)
    )
    arrival_cols = [
        when(col("source") == i, col("arrived_at")) for i in range(len(sources))
    ]
    source_summaries = (
        concat_ws(" ", count(arrived_at), F.max(arrived_at))
        for arrived_at in arrival_cols
    )
    fingerprints_df = combined_df.groupBy("run_at").agg(
        F.min("source").alias("source"),
        concat_ws("; ", *source_summaries).alias("mark"),
    )
    return dict(
        collect_distinct_values(
            fingerprints_df.filter("source = 0"), struct("run_at", "mark").alias("runs")
        )
    )


def get_runs_to_apply(
    runs: Collection[datetime], changed_runs: Collection[datetime]
) -> list[datetime]:
    """Return the changed runs in order, along with later runs on the same day, which must be reapplied."""
    pending = []
    for run in sorted(runs):
        if run in changed_runs or (pending and pending[-1].date() == run.date()):
            pending.append(run)
    return pending
