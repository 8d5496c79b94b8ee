"""Helpers for run timestamps, which are timezone-naive. Nothing here depends on the session time zone."""

from collections.abc import Iterable
from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, hour, make_dt_interval

EPOCH = datetime(1970, 1, 1)


def run_timestamp_literal(run_at: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. A plain `lit(datetime)` would be shifted by the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{run_at.isoformat(' ')}'")


def is_run(run_at: datetime) -> Column:
    """Return a predicate matching rows from the given run."""
    return col("run_at") == run_timestamp_literal(run_at)


def in_runs(runs: Iterable[datetime]) -> Column:
    """Return a predicate matching rows from any of the given runs."""
    return col("run_at").isin([run_timestamp_literal(run_at) for run_at in runs])


def on_day(day: date) -> Column:
    """Return a predicate matching rows from runs on the given date."""
    return col("run_at").between(
        *(
            run_timestamp_literal(datetime.combine(day, bound))
            for bound in (time.min, time.max)
        )
    )


def run_day() -> Column:
    """Return `run_at` as a date."""
    return col("run_at").cast("date")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed from `start` to `end` as an exact decimal."""
    return (end - start).cast("decimal(20, 6)")


def hour_start(moment: Column) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = moment.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(moment))
