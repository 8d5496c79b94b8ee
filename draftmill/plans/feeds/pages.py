"""Parse scraped HTML tables into typed rows for the three feed types."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from draftmill.functions import labels
from draftmill.operators.binding import (
    parse_typed_columns,
    with_column_positions,
    with_cell_texts,
)
from draftmill.operators.selection import deduplicate_by_source_id
from draftmill.plans.feeds.stat_lines import clean_pages
from draftmill.schemas import (
    BASKETBALL_LISTS,
    FOOTBALL_LISTS,
    FOOTBALL_PROJECTION_FIELDS,
    PROJECTION_FIELDS,
    STATS_FIELDS,
    Field,
)
from draftmill.sources.html_tables import parse_page_tables
from draftmill.sources.registry import Registry

# Flattened header of a football page's first column, where the header cell above "Player" is blank.
FOOTBALL_LABEL_HEADER = "unnamed: 0_level_0_player"

_PAGE_COLUMNS = ["page_id", "run_at", "endpoint"]
_PAGE_ROW_COLUMNS = ["page_id", "row_idx", "run_at", "endpoint"]


def extract_tables(
    pages: DataFrame, endpoints: Collection[str] | None = None
) -> DataFrame:
    """Deduplicate pages by `page_id` and parse each page's table into `column_names` and `rows`."""
    if endpoints is not None:
        pages = pages.filter(col("endpoint").isin(*endpoints))
    return parse_page_tables(
        deduplicate_by_source_id(pages.select(*_PAGE_COLUMNS, "html"), "page_id")
    )


def table_rows(tables: DataFrame) -> DataFrame:
    """Explode each table into rows with `row_idx` and `cells`, keeping the page columns."""
    return tables.select("*", posexplode("rows").alias("row_idx", "cells")).drop("rows")


def _extract_rows_by_header(
    tables: DataFrame, endpoints: Sequence[str], headers: Sequence[str]
) -> DataFrame:
    feed_tables = tables.filter(col("endpoint").isin(*endpoints))
    return with_cell_texts(table_rows(with_column_positions(feed_tables, headers)))


def basketball_projections(tables: DataFrame) -> DataFrame:
    """Parse the eight basketball projection lists, extracting player and team from the label."""
    rows = _extract_rows_by_header(
        tables, BASKETBALL_LISTS, [field.name for field in PROJECTION_FIELDS]
    )
    return parse_typed_columns(rows, PROJECTION_FIELDS, _PAGE_ROW_COLUMNS).withColumns(
        {
            "player": labels.extract_bracket_label_player("player"),
            "team": labels.extract_bracket_label_team("player"),
        }
    )


def get_stats_fields(registry: Registry) -> list[Field]:
    """Return the stats feed's fields in default order, with overrides and additions from the registry."""
    fields_by_name = {
        field.name: field for field in (*STATS_FIELDS, *registry.fields("stats"))
    }
    return list(fields_by_name.values())


def basketball_stats(tables: DataFrame, registry: Registry) -> DataFrame:
    """Parse the per-game statistics into one cleaned row per page and player."""
    return clean_pages(
        tables.filter(col("endpoint") == "stats"),
        get_stats_fields(registry),
        _PAGE_ROW_COLUMNS,
    )


def football_projections(tables: DataFrame) -> DataFrame:
    """Parse the stat projections for the four positions, extracting player name and team from the label."""
    headers = [
        FOOTBALL_LABEL_HEADER if field.column == "player_name" else field.name
        for field in FOOTBALL_PROJECTION_FIELDS
    ]
    rows = _extract_rows_by_header(tables, FOOTBALL_LISTS, headers)
    label = col("player_name")
    return parse_typed_columns(
        rows, FOOTBALL_PROJECTION_FIELDS, _PAGE_ROW_COLUMNS
    ).withColumns(
        {
            "player_name": labels.strip_last_word(label),
            "player_team_id": labels.extract_last_word(label),
        }
    )


def parse_page_feeds(
    tables: DataFrame, registry: Registry
) -> dict[tuple[str, ...], DataFrame]:
    """Return a typed DataFrame for each feed type, keyed by the endpoints it covers."""
    return {
        BASKETBALL_LISTS: basketball_projections(tables),
        ("stats",): basketball_stats(tables, registry),
        FOOTBALL_LISTS: football_projections(tables),
    }
