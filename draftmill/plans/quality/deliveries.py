"""Data quality checks for landed CSV files. A delivery is the set of files that share an endpoint and a run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    get,
    inline,
    length,
    lit,
    size,
    when,
)

from draftmill.functions.dates import run_day
from draftmill.functions.literals import typed_literal
from draftmill.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from draftmill.operators.binding import with_column_positions
from draftmill.operators.checks import detect_name_drift
from draftmill.operators.selection import first_per_key
from draftmill.sources.csv_text import data_records, record_count, with_header
from draftmill.sources.registry import Registry

DELIVERY_KEYS = ["run_at", "endpoint"]

# Width limit for fields with no declared width, such as numeric fields.
DEFAULT_WIDTH = 64


def _explode_cells(files: DataFrame) -> DataFrame:
    """Return one row per data cell with its `field_name`. For duplicate column names, use the first column."""
    with_positions = with_column_positions(
        with_header(files), array_distinct("column_names")
    )
    # Headers are never empty, but a plain `explode` would still add a non-empty filter that re-parses the header.
    exploded = data_records(with_positions).withColumn("at", explode_outer("positions"))
    return exploded.selectExpr(
        *DELIVERY_KEYS, "column_names[at] AS field_name", "cells[at] AS cell"
    )


def validate_non_empty(files: DataFrame, registry: Registry) -> DataFrame:
    """Check that each registered feed's latest delivery has at least one record, for every day with files."""
    delivered = files.groupBy("endpoint", run_day().alias("load_date"), "run_at").agg(
        count("*").alias("file_count"), F.sum(record_count()).alias("row_count")
    )
    endpoints = explode(typed_literal(registry.endpoints, "array<string>"))
    expected = (
        files.select(run_day().alias("load_date"))
        .distinct()
        .withColumn("endpoint", endpoints)
    )
    latest = first_per_key(delivered, ["endpoint", "load_date"], [desc("run_at")])
    counts = expected.join(latest, ["endpoint", "load_date"], "left").fillna(
        0, ["file_count", "row_count"]
    )
    return counts.withColumn("passed", col("row_count") > 0)


def detect_schema_drift(files: DataFrame, registry: Registry) -> DataFrame:
    """Report missing and unexpected fields, relative to the registry, for each file with a header."""
    missing, unexpected = detect_name_drift(
        col("column_names"), registry.declared_fields()["name"]
    )
    drift = with_header(files).select(
        "file_id",
        *DELIVERY_KEYS,
        missing.alias("missing_fields"),
        unexpected.alias("unexpected_fields")
    )
    return drift.withColumn(
        "passed", size("missing_fields") + size("unexpected_fields") == 0
    )


def validate_field_widths(files: DataFrame, registry: Registry) -> DataFrame:
    """Report the maximum length and the number of values over the width limit, per delivery and registered field."""
    field_keys = [*DELIVERY_KEYS, "field_name"]
    declared = (
        files.select(*DELIVERY_KEYS)
        .distinct()
        .select(*DELIVERY_KEYS, inline(registry.declared_fields()))
    )
    limit = coalesce(
        when(col("data_type") == "varchar", col("max_width")), lit(DEFAULT_WIDTH)
    )
    limits = declared.select(
        *DELIVERY_KEYS, col("name").alias("field_name"), limit.alias("width_limit")
    )
    length_counts = (
        _explode_cells(files)
        .groupBy(*field_keys, length("cell").alias("length"))
        .count()
    )
    return (
        limits.join(length_counts, field_keys, "left")
        .groupBy(*field_keys, "width_limit")
        .agg(
            F.max("length").alias("max_length"),
            expr("sum(if(length > width_limit, count, 0)) AS too_long"),
        )
        .withColumn("passed", col("too_long") == 0)
    )


def infer_column_types(files: DataFrame, registry: Registry) -> DataFrame:
    """Infer the narrowest type for each column of each delivery and compare it with the registered type.

    As in a typical CSV loader, an integer column that contains nulls is inferred as float.
    """
    types = ["integer", "float", "varchar"]
    cell = col("cell")
    type_index = (
        when(cell.rlike(INTEGER_PATTERN), 0)
        .when(~cell.rlike(DECIMAL_PATTERN), 2)
        .otherwise(1)
    )
    column_stats = (
        _explode_cells(files)
        .groupBy(*DELIVERY_KEYS, "field_name")
        .agg(
            count(cell).alias("value_count"),
            count_if(cell.isNull()).alias("null_count"),
            get(lit(types), F.max(type_index)).alias("inferred_type"),
        )
    )
    declared = F.filter(
        registry.declared_fields(), lambda field: field["name"] == col("field_name")
    )
    return column_stats.withColumn(
        "registered_type", get(declared, 0)["data_type"]
    ).withColumn("differs", ~col("inferred_type").eqNullSafe(col("registered_type")))
