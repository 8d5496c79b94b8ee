"""Map raw cells to named, typed columns using their header.

Headers vary across pages and files. Column positions are resolved once per header, before its rows are
exploded, and each row then selects its cells by position.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    lit,
    transform,
    when,
)

from draftmill.functions.literals import typed_literal
from draftmill.functions.numbers import printed_number, whole_number
from draftmill.schemas import Field


def with_column_positions(df: DataFrame, names: Sequence[str] | Column) -> DataFrame:
    """Add `positions`: the zero-based index of each name's first occurrence in `column_names`, or -1 if missing."""
    names_col = (
        names if isinstance(names, Column) else typed_literal(names, "array<string>")
    )
    positions = transform(
        names_col, lambda name: (array_position("column_names", name) - 1).cast("int")
    )
    return df.withColumn("positions", positions)


def with_cell_texts(df: DataFrame, fill_value: str | None = None) -> DataFrame:
    """Add `texts`: the `cells` at `positions`. Missing columns become null, and null cells become `fill_value`."""
    texts = transform(
        "positions",
        lambda position: when(
            position >= 0, coalesce(get("cells", position), lit(fill_value))
        ),
    )
    return df.withColumn("texts", texts)


def parse_typed_columns(
    df: DataFrame, fields: Sequence[Field], keep_cols: Sequence[str]
) -> DataFrame:
    """Select `keep_cols` and one typed column per field, parsed from `texts`. Unparseable numbers become null."""
    texts, numbers = col("texts"), col("numbers")

    def parse_field(index: int, field: Field) -> Column:
        if field.is_text:
            return texts[index]
        return (
            whole_number(numbers[index])
            if field.data_type == "integer"
            else numbers[index]
        )

    return df.withColumn("numbers", transform(texts, printed_number)).select(
        *keep_cols,
        *(
            parse_field(index, field).alias(field.column)
            for index, field in enumerate(fields)
        )
    )
