"""Contract tests for scraped feeds: a feed has rows, matches the registered columns and respects width limits."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    col,
    concat,
    expr,
    length,
    lit,
    size,
    when,
)

from draftmill.functions.numbers import sum_or_zero, sum_columns
from draftmill.operators.checks import detect_name_drift
from draftmill.operators.selection import union_by_name
from draftmill.plans.feeds.pages import FOOTBALL_LABEL_HEADER
from draftmill.schemas import BASKETBALL_LISTS, FOOTBALL_LISTS
from draftmill.sources.registry import Registry

_COUNT_COLUMNS = ["row_count", "drifted_pages", "overlong_values"]


def run_feed_tests(
    tables: DataFrame, feeds: Iterable[DataFrame], registry: Registry
) -> DataFrame:
    """Test the page tables and their typed feeds, returning one row per run and registered endpoint with a page."""
    missing, unexpected = detect_name_drift(
        _extracted_column_names(), registry.declared_fields()["name"]
    )
    has_drift = (size("rows") > 0) & (size(missing) + size(unexpected) > 0)
    metric_dfs = [
        tables.select("run_at", "endpoint", lit(0), has_drift.cast("int"), lit(0)),
        *(
            df.select(
                "run_at",
                "endpoint",
                lit(1),
                lit(0),
                _count_overlong_values(df, registry),
            )
            for df in feeds
        ),
    ]
    return (
        union_by_name(
            df.toDF("run_at", "endpoint", *_COUNT_COLUMNS) for df in metric_dfs
        )
        .filter(col("endpoint").isin(registry.endpoints))
        .groupBy("run_at", "endpoint")
        .agg(*(sum_or_zero(name).alias(name) for name in _COUNT_COLUMNS))
        .withColumn(
            "passed",
            expr("row_count > 0 AND drifted_pages = 0 AND overlong_values = 0"),
        )
    )


def _extracted_column_names() -> Column:
    """Return a page's column names after its player labels are split into separate fields."""
    names = col("column_names")
    endpoint = col("endpoint")
    label_cols = when(
        array_contains(names, FOOTBALL_LABEL_HEADER),
        lit(["player_name", "player_team_id"]),
    )
    football_cols = array_except(names, lit([FOOTBALL_LABEL_HEADER, "misc_fpts"]))
    return (
        when(endpoint.isin(*BASKETBALL_LISTS), array_append(names, "Team"))
        .when(
            endpoint.isin(*FOOTBALL_LISTS),
            concat(football_cols, label_cols.otherwise(array())),
        )
        .otherwise(names)
    )


def _count_overlong_values(df: DataFrame, registry: Registry) -> Column:
    """Count the string values in each row that exceed the endpoint's width limits."""
    exceeds_limit = (
        length(column) > limit for column, limit in registry.width_limits(df).items()
    )
    return sum_columns(
        [lit(0), *(when(condition, 1).otherwise(0) for condition in exceeds_limit)]
    )
