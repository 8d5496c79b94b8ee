"""Parse the first table of each stored HTML page.

Spark's XPath functions reject ordinary HTML, so this step runs in Python on Arrow batches. It only
extracts the cells. Column binding, casting, cleaning and all later steps run in Spark.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import islice, takewhile, zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StringType, StructType

# Matches one markup token and the text after it. As a fast path, it also consumes a cell's end tag and any
# plain cells that follow, since those make up most of a page.
_TOKEN_PATTERN = re.compile(
    r"""
    <(?: !--.*?(?:-->|\Z)
       | (script|style)\b.*?(?:</\1\s*>|\Z)
       | ([/!?]?[a-z][^\s/>]*+) ((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+) (?:>|\Z)
    )
    ([^<]*+ (?:<(?![/!?]?[a-z]|!--)[^<]*+)*+)
    (</t[dh]> (?-i:<td>[^<]*+</td>)*+)?
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_SECTION_TAGS = frozenset({"thead", "tbody", "tfoot", "/thead", "/tbody", "/tfoot"})
_STRUCTURE_TAGS = _SECTION_TAGS | {"tr", "td", "th", "/tr", "/td", "/th"}

# Python strings use far more memory than the raw markup, so only a few pages are parsed at a time.
_PAGE_BATCH_SIZE = 64

# Each page's table becomes a single Spark row, which can hold roughly this many cells.
MAX_SPANNED_CELLS = 50_000_000


class HeaderTooWide(ValueError):
    """Raised when a table's header spans expand to more cells than one Spark row can hold."""


@dataclass
class _Row:
    """A table row before span expansion: the raw cell texts and any attributes, keyed by cell index."""

    texts: list[str] = field(default_factory=list)
    attributes: dict[int, str] = field(default_factory=dict)
    has_data_cell: bool = False


def parse_page_tables(pages_df: DataFrame) -> DataFrame:
    """Replace each page's `html` with the `column_names` and body `rows` of its first table.

    Uses the first visible table that contains text. Spanning cells are repeated, empty cells are null, and
    every row has one cell per column name. Both arrays are empty if there is no such table. All other
    columns pass through, so select only the ones you need first.

    A header too wide to expand is never truncated. Its page returns no body rows and sets `header_too_wide`.
    """
    cells_type = ArrayType(StringType())
    schema = (
        StructType(list(pages_df.drop("html").schema))
        .add("column_names", cells_type)
        .add("rows", ArrayType(cells_type))
    )
    return pages_df.mapInArrow(_read_batches, schema.add("header_too_wide", "boolean"))


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cells_type = pa.list_(pa.string())
    for batch in batches:
        for start in range(0, batch.num_rows, _PAGE_BATCH_SIZE):
            pages = batch.slice(start, _PAGE_BATCH_SIZE)
            column_names, rows, too_wide = zip(
                *map(_read_page, pages["html"].to_pylist())
            )
            tables = pages.drop_columns("html").append_column(
                "column_names", pa.array(column_names, cells_type)
            )
            tables = tables.append_column("rows", pa.array(rows, pa.list_(cells_type)))
            yield tables.append_column("header_too_wide", pa.array(too_wide))


def _read_page(html: str | None) -> tuple[list, list, bool]:
    try:
        return *read_first_table(html or ""), False
    except HeaderTooWide:
        return [], [], True


def read_first_table(html: str) -> tuple[list[str | None], list[list[str | None]]]:
    """Return the column names and body rows of the page's first visible, non-empty table."""
    for head, body in _iter_visible_tables(html):
        if not any(unescape(text).strip() for row in head + body for text in row.texts):
            continue
        if not head:
            head = list(
                takewhile(lambda row: row.texts and not row.has_data_cell, body)
            )
            body = body[len(head) :]
        expanded_rows = _expand_spans(head + body, len(head))
        column_names = _flatten_headers(list(islice(expanded_rows, len(head))))
        padding = [None] * len(column_names)
        return column_names, [
            (row + padding)[: len(column_names)] for row in expanded_rows
        ]
    return [], []


def _iter_visible_tables(html: str) -> Iterator[tuple[list[_Row], list[_Row]]]:
    """Yield the `thead` rows and remaining rows of each visible top-level table. Nested tables become cell text."""
    depth, hidden, in_cell = 0, False, False
    head = body = section = row = None
    for _, tag, attributes, text, cell_end in _TOKEN_PATTERN.findall(html):
        tag = tag.lower()
        if tag == "table":
            depth += 1
            if depth == 1:
                head, body, row = [], [], None
                section = body
                hidden = _HIDDEN_STYLE_PATTERN.search(
                    _get_attribute(attributes, "style")
                )
        elif tag == "/table" and depth:
            depth -= 1
            in_cell = in_cell and depth > 0
            if not depth and not hidden:
                yield head, body
        elif tag in _STRUCTURE_TAGS and depth == 1:
            in_cell = tag in ("td", "th")
            if tag in _SECTION_TAGS:
                section = head if tag == "thead" else body
                row = None
            elif tag == "/tr":
                row = None
            elif tag == "tr" or (in_cell and row is None):
                section.append(row := _Row())
            if in_cell:
                if attributes:
                    row.attributes[len(row.texts)] = attributes
                row.texts.append("")
                row.has_data_cell |= tag == "td"
        if in_cell:
            row.texts[-1] += " " + text if tag == "br" else text
            if cell_end and depth == 1:
                in_cell = False
                if plain_cells := cell_end[len("</td><td>") :]:
                    row.texts += plain_cells.removesuffix("</td>").split("</td><td>")
                    row.has_data_cell = True
    if depth and not hidden:
        yield head, body


def _get_attribute(attributes: str, attribute_name: str) -> str:
    values = (
        value
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
        if name.lower() == attribute_name
    )
    return next(values, "").strip("\"' ")


def _parse_span(attributes: str, name: str) -> float:
    """Parse a span attribute as a float, since `float` accepts any number of digits."""
    digits = re.match(r"[0-9]+", _get_attribute(attributes, name))
    return max(float(digits[0]), 1) if digits else 1


def _expand_spans(rows: list[_Row], num_header_rows: int) -> Iterator[list[str | None]]:
    """Yield each row's cleaned cell texts, repeating cells across their `colspan` and `rowspan`.

    Spans in body rows are only expanded up to the header width, since columns beyond it have no name.
    """
    pending_rowspans: dict[int, tuple[str | None, float]] = {}
    header_width = 0
    for row_idx, row in enumerate(rows):
        in_header = row_idx < num_header_rows
        texts = [
            " ".join((unescape(raw) if "&" in raw else raw).split()) or None
            for raw in row.texts
        ]
        if pending_rowspans or "span" in "".join(row.attributes.values()).lower():
            cells, col_idx = dict(pending_rowspans), 0
            for cell_idx, text in enumerate(texts):
                colspan, rowspan = (
                    _parse_span(row.attributes.get(cell_idx, ""), name)
                    for name in ("colspan", "rowspan")
                )
                if in_header and (len(cells) + colspan) * len(rows) > MAX_SPANNED_CELLS:
                    raise HeaderTooWide(f"a header cell spans {colspan:.0f} columns")
                for _ in range(
                    int(colspan if in_header else min(colspan, header_width - col_idx))
                ):
                    while col_idx in cells:
                        col_idx += 1
                    cells[col_idx] = (text, rowspan)
            pending_rowspans = {
                idx: (text, rowspan - 1)
                for idx, (text, rowspan) in cells.items()
                if rowspan > 1
            }
            texts = [
                cells[idx][0] if idx in cells else None
                for idx in range(max(cells, default=-1) + 1)
            ]
        if in_header:
            header_width = max(header_width, len(texts))
        yield texts


def _flatten_headers(levels: list[list[str | None]]) -> list[str | None]:
    """Flatten a multi-level header, e.g. RUSHING over YDS becomes `rushing_yds`. A single level is returned as is."""
    if len(levels) == 1:
        return levels[0]
    return [
        "_".join(
            text or f"unnamed: {col_idx}_level_{level}"
            for level, text in enumerate(texts)
        ).lower()
        for col_idx, texts in enumerate(zip_longest(*levels))
    ]
