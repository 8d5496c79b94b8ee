"""Clean per-game statistics from current pages and historical season sheets.

Drops repeated header rows, fills nulls, and deduplicates traded players by keeping their first row (the season
total). Names are ASCII-folded after deduplication, so players whose names differ only by an accent are both kept.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from draftmill.functions.names import ascii_fold
from draftmill.operators.binding import (
    parse_typed_columns,
    with_column_positions,
    with_cell_texts,
)
from draftmill.operators.selection import first_per_key
from draftmill.schemas import STATS_FIELDS, Field, get_column_names

# Default value for empty cells, including those in string columns.
FILL_VALUE = "0.0"

# The source repeats its header inside the table. Those rows have this value in the rank column.
HEADER_MARKER = "Rk"


def _cast_and_normalize(
    df: DataFrame, fields: Sequence[Field], passthrough_columns: Sequence[str]
) -> DataFrame:
    return parse_typed_columns(df, fields, passthrough_columns).withColumn(
        "player", ascii_fold(col("player"))
    )


def clean_pages(
    tables: DataFrame, fields: Sequence[Field], passthrough_columns: Sequence[str]
) -> DataFrame:
    """Return one typed row per page and player. Each page is a single input row, so no shuffle is needed."""

    def get_cell(cells: Column, field_name: str) -> Column:
        position = col("positions")[[field.name for field in fields].index(field_name)]
        return coalesce(get(cells, position), lit(FILL_VALUE))

    def build_sort_key(cells: Column, index: Column) -> Column:
        sort_key = struct(
            get_cell(cells, "Player").alias("name"), index.alias("row_idx")
        )
        return when(get_cell(cells, "Rk") != HEADER_MARKER, sort_key)

    def is_first_occurrence(current: Column, index: Column) -> Column:
        return current.isNotNull() & ~current["name"].eqNullSafe(
            get("by_name", index - 1)["name"]
        )

    indexed_tables = with_column_positions(tables, [field.name for field in fields])
    keyed_tables = indexed_tables.withColumn(
        "by_name", sort_array(transform("rows", build_sort_key))
    )
    first_rows = transform(
        F.filter("by_name", is_first_occurrence),
        lambda entry: entry.withField("cells", get("rows", entry["row_idx"])),
    )
    return _cast_and_normalize(
        with_cell_texts(keyed_tables.select("*", inline(first_rows)), FILL_VALUE),
        fields,
        passthrough_columns,
    )


def drop_header_rows(sheets: DataFrame) -> DataFrame:
    """Drop repeated header rows from the raw sheets. Rows with a null rank are kept as player rows."""
    return sheets.filter(~col("rk").eqNullSafe(HEADER_MARKER))


def clean_seasons(sheets: DataFrame) -> DataFrame:
    """Clean the raw sheets into one typed row per season and player."""
    player_rows = drop_header_rows(sheets).fillna({"player": FILL_VALUE})
    first_rows = first_per_key(player_rows, ["season", "player"], ["row_id"])
    cell_texts = transform(
        array(*get_column_names(STATS_FIELDS)),
        lambda text: coalesce(text, lit(FILL_VALUE)),
    )
    return _cast_and_normalize(
        first_rows.withColumn("texts", cell_texts), STATS_FIELDS, ["row_id", "season"]
    )
