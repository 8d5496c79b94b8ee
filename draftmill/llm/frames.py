"""Small DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    lit,
    md5,
    pmod,
    unhex,
    xxhash64,
)

_SAMPLING_BUCKETS = 2**40


def row_key(id_col: str, *content_cols: str) -> Column:
    """Return a non-null, 16-byte surrogate key derived from a document's id and content.

    Operators work on narrow projections and join back on this key, since ids may be null or duplicated.
    """
    content_hashes = [xxhash64(name).cast("string") for name in content_cols]
    return unhex(md5(concat_ws(" ", *content_hashes, col(id_col).cast("string"))))


def get_unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any existing columns with the same names."""
    temp_col = get_unused_column_name(df, "_result")
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def hash_sample_predicate(fraction: Column | float, seed: int) -> Column:
    """Match about `fraction` of the `text` values, regardless of partitioning. Duplicates are sampled together."""
    return (
        pmod(xxhash64("text", lit(seed)), lit(_SAMPLING_BUCKETS))
        < lit(fraction) * _SAMPLING_BUCKETS
    )


def sample_texts(examples_df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample up to roughly `sample_size` distinct texts from `(text, label)` rows, each with its mean label.

    The predicate depends only on the text, so Spark pushes it down to the scan, before any join with the labels.
    """
    fraction = sample_size / max(examples_df.count(), 1)
    examples_df = examples_df.select(
        coalesce("text", lit("")).alias("text"), col("label").cast("double")
    )
    return (
        examples_df.filter(hash_sample_predicate(fraction, seed))
        .groupBy("text")
        .agg(avg("label").alias("label"))
    )
