"""Standardization of numeric columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from draftmill.operators.joins import join_summary


def with_standard_scores(
    df: DataFrame, group: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add per-group z-scores as `z_<column>`, using the population standard deviation.

    Nulls and constant columns score 0. The input is read twice, so materialize it first if it is expensive to compute.
    """
    # Detect constant columns by min/max, since floating-point error can give equal values a nonzero stddev.
    group_stats_df = df.groupBy(*group).agg(
        *(expr(f"avg({name}) AS _mean_{name}") for name in columns),
        *(
            expr(
                f"if(min({name}) < max({name}), stddev_pop({name}), NULL) AS _sd_{name}"
            )
            for name in columns
        ),
    )
    z_score_exprs = (
        f"coalesce(try_divide({name} - _mean_{name}, _sd_{name}), 0) AS z_{name}"
        for name in columns
    )
    return join_summary(df, group_stats_df, group).selectExpr(
        *df.columns, *z_score_exprs
    )
