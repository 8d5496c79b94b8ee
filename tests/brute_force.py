"""Naive Python reference implementations for results that SQL cannot express, written independently of the library."""

import re
import unicodedata
from collections import defaultdict
from html.parser import HTMLParser

from draftmill.functions.names import ASCII_TRANSLITERATIONS
from draftmill.schemas import (
    BASKETBALL_LISTS,
    FOOTBALL_LISTS,
    FOOTBALL_STATISTICS,
    PROJECTION_FIELDS,
    STATS_FIELDS,
)
from tests.support import read_input_records


class _TableParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.tables = []
        self.in_head = False
        self.cell = None

    def handle_starttag(self, tag, attributes):
        attributes = dict(attributes)
        if tag == "table":
            self.tables.append(
                {"style": attributes.get("style", "").replace(" ", ""), "rows": []}
            )
        elif tag in ("thead", "tbody"):
            self.in_head = tag == "thead"
        elif tag == "tr":
            self.cell = None
            self.tables[-1]["rows"].append({"head": self.in_head, "cells": []})
        elif tag in ("td", "th"):
            self.cell = {"tag": tag, "text": "", **attributes}
            self.tables[-1]["rows"][-1]["cells"].append(self.cell)
        elif tag == "br":
            self.handle_data(" ")

    def handle_endtag(self, tag):
        if tag in ("td", "th", "tr", "table"):
            self.cell = None
        if tag in ("thead", "table"):
            self.in_head = False

    def handle_data(self, data):
        if self.cell and self.cdata_elem is None:
            self.cell["text"] += data


def parse_first_table(html: str | None) -> tuple[list, list]:
    parser = _TableParser()
    parser.feed(html or "")
    for table in parser.tables:
        grid = {}
        for y, row in enumerate(table["rows"]):
            for cell in row["cells"]:
                x = next(x for x in range(1000) if (y, x) not in grid)
                for row_offset in range(int(cell.get("rowspan", 1))):
                    for col_offset in range(int(cell.get("colspan", 1))):
                        grid[y + row_offset, x + col_offset] = (
                            " ".join(cell["text"].split()) or None
                        )
        if "display:none" in table["style"] or not any(grid.values()):
            continue
        header_levels = sum(row["head"] for row in table["rows"])
        if not header_levels:
            is_header_row = [
                all(cell["tag"] == "th" for cell in row["cells"])
                for row in table["rows"]
            ]
            header_levels = [*is_header_row, False].index(False)
        column_indices = range(
            max((x + 1 for y, x in grid if y < header_levels), default=0)
        )
        flattened_headers = [
            "_".join(
                grid.get((y, x)) or f"unnamed: {x}_level_{y}"
                for y in range(header_levels)
            ).lower()
            for x in column_indices
        ]
        body = [
            [grid.get((y, x)) for x in column_indices]
            for y in range(header_levels, len(table["rows"]))
        ]
        return (
            [grid[0, x] for x in column_indices]
            if header_levels == 1
            else flattened_headers
        ), body
    return [], []


def parse_page_tables(data_dir: str) -> list[dict]:
    pages = {
        page["page_id"]: page for page in read_input_records(data_dir, "feed_pages")
    }.values()
    return [
        page | dict(zip(("column_names", "rows"), parse_first_table(page["html"])))
        for page in pages
    ]


def table_rows(pages: list[dict], endpoints=None) -> list[dict]:
    return [
        page
        | {
            "row_idx": index,
            "cells": cells,
            "named": dict(zip(page["column_names"], cells)),
        }
        for page in pages
        if endpoints is None or page["endpoint"] in endpoints
        for index, cells in enumerate(page["rows"])
    ]


def parse_number(text: str | None) -> float | None:
    digits = (text or "").replace(",", "")
    return float(digits) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", digits) else None


def ascii_fold(name: str) -> str:
    chars = []
    for char in name:
        base = unicodedata.normalize("NFD", char)[0]
        if unicodedata.name(base, "").startswith("LATIN"):
            chars.append(ASCII_TRANSLITERATIONS.get(base, base))
        elif not (unicodedata.combining(char) and chars and chars[-1].isascii()):
            chars.append(char)
    return "".join(chars)


def basketball_projections(pages: list[dict]) -> list[dict]:
    rows = table_rows(pages, BASKETBALL_LISTS)
    for row in rows:
        label = row["named"].get("Player")
        row |= {
            field.column: parse_number(row["named"].get(field.name))
            for field in PROJECTION_FIELDS
        }
        row["player"] = label and label.split(" (")[0]
        row["team"] = (
            label.split("(")[1].split(" -")[0] if "(" in (label or "") else None
        )
    return rows


def basketball_stats(pages: list[dict]) -> list[dict]:
    deduplicated = {}
    for row in table_rows(pages, ["stats"]):
        filled_cells = {
            name: "0.0" if cell is None else cell for name, cell in row["named"].items()
        }
        for field in STATS_FIELDS:
            value = (
                filled_cells.get(field.name)
                if field.is_text
                else parse_number(filled_cells.get(field.name))
            )
            if field.data_type == "integer":
                value = int(value) if value is not None and value.is_integer() else None
            row[field.column] = value
        if row["rk"] != "Rk":
            deduplicated.setdefault((row["page_id"], row["player"]), row)
    return [
        row | {"player": row["player"] and ascii_fold(row["player"])}
        for row in deduplicated.values()
    ]


def football_projections(pages: list[dict]) -> list[dict]:
    rows = table_rows(pages, FOOTBALL_LISTS)
    for row in rows:
        label = row["named"].get("unnamed: 0_level_0_player")
        row["player_name"], row["player_team_id"], *_ = (
            *(label.rsplit(" ", 1) if label else []),
            None,
            None,
        )
        row |= {
            name: parse_number(row["named"].get(name)) for name in FOOTBALL_STATISTICS
        }
    return rows


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


def components(edges) -> dict:
    """Map each node in `edges` to the smallest node in its connected component."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in component_by_node.items()}


def group_rows(rows, *columns: str) -> dict[tuple, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in columns)].append(row)
    return groups
