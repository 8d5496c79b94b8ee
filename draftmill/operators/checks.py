"""Data quality checks that run on any table and return a report."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    map_from_arrays,
    sort_array,
    struct,
)

from draftmill.functions.numbers import sum_or_zero


def find_duplicate_keys(
    df: DataFrame, group_cols: Sequence[str], key_col: str, source_id_col: str
) -> DataFrame:
    """Return the non-null keys that are duplicated within a group, with `row_count` and `source_rows`.

    `source_rows` counts the distinct values of `source_id_col`, so 1 means that the same row was redelivered.
    """
    counts = (
        df.dropna(subset=key_col)
        .groupBy(*group_cols, key_col)
        .agg(
            F.count("*").alias("row_count"),
            count_distinct(source_id_col).alias("source_rows"),
        )
    )
    return counts.filter(col("row_count") > 1)


def check_not_null(
    df: DataFrame, group_cols: Sequence[str], required_cols: Sequence[str]
) -> DataFrame:
    """Return one row per group and required column, with `row_count`, `null_count` and `passed`."""
    null_counts = map_from_arrays(
        lit(list(required_cols)), array(*(count_if(isnull(c)) for c in required_cols))
    )
    counts = df.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"), null_counts.alias("nulls")
    )
    return counts.select(
        "*", explode("nulls").alias("column_name", "null_count")
    ).selectExpr(
        *group_cols,
        "column_name",
        "row_count",
        "null_count",
        "null_count = 0 AS passed",
    )


def check_text_widths(
    df: DataFrame, group_cols: Sequence[str], limits: Mapping[str, Column]
) -> DataFrame:
    """Return one row per group and text column, with `width_limit`, `max_length`, `too_long` and `passed`.

    A limit may depend on the grouping columns. A null limit means the length is unbounded.
    """
    length_structs = [
        struct(
            lit(name).alias("column_name"),
            limit.alias("width_limit"),
            length(name).alias("length"),
        )
        for name, limit in limits.items()
    ]
    widths = (
        df.select(*group_cols, inline(array(*length_structs)))
        .groupBy(*group_cols, "column_name", "width_limit")
        .agg(
            F.max("length").alias("max_length"),
            count_if(col("length") > col("width_limit")).alias("too_long"),
        )
    )
    return widths.withColumn("passed", col("too_long") == 0)


def run_column_tests(
    df: DataFrame, not_null: Sequence[str], unique: str | None = None
) -> DataFrame:
    """Run not-null and uniqueness tests in a single scan.

    Returns one row per test, with `column_name`, `test_name`, `row_count`, `failures` and `passed`.
    `failures` counts distinct duplicated non-null values for `unique`, and rows with a null for `not_null`.
    """
    key_counts = df.groupBy(*filter(None, [unique])).agg(
        F.count("*").alias("_rows"),
        *(count_if(isnull(c)).alias(f"_null_{c}") for c in not_null),
    )
    failures = {
        (column, "not_null"): sum_or_zero(f"_null_{column}") for column in not_null
    }
    if unique:
        failures[unique, "unique"] = count_if(isnotnull(unique) & (col("_rows") > 1))
    outcomes = [
        struct(
            lit(column).alias("column_name"),
            lit(test).alias("test_name"),
            count.alias("failures"),
        )
        for (column, test), count in failures.items()
    ]
    totals = key_counts.agg(
        sum_or_zero("_rows").alias("row_count"), array(*outcomes).alias("outcomes")
    )
    return totals.select("row_count", inline("outcomes")).selectExpr(
        "column_name", "test_name", "row_count", "failures", "failures = 0 AS passed"
    )


def detect_name_drift(observed: Column, expected: Column) -> tuple[Column, Column]:
    """Return sorted arrays of the missing names and the unexpected names."""
    return sort_array(array_except(expected, observed)), sort_array(
        array_except(observed, expected)
    )
