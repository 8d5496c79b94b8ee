"""Helpers for building literal columns and local DataFrames from config values."""

import json
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import create_map, from_json, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def typed_literal(value: object, data_type: str) -> Column:
    """Convert nested lists and dicts to a single literal of the given type, which Catalyst constant-folds once."""
    return from_json(lit(json.dumps(value)), data_type)


def create_named_map(entries: Mapping[object, Column]) -> Column:
    """Create a map column with literal keys, for lookups or for exploding into one row per key."""
    return create_map(
        *(column for key, value in entries.items() for column in (lit(key), value))
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from a few metadata rows, so Spark knows its size and needs no Python task."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
