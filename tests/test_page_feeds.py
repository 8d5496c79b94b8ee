"""Compare queries over stored pages with a brute-force reference implementation."""

import pytest

from draftmill.operators import joins
from draftmill.plans.feeds import queries as feeds
from draftmill.plans.quality.queries import feed_contract_tests
from draftmill.schemas import BASKETBALL_LISTS
from draftmill.streaming.queries import stream_page_health
from tests import brute_force
from tests.brute_force import group_rows
from tests.support import assert_same_rows, get_executed_plan, values

FEEDS = (
    brute_force.basketball_projections,
    brute_force.basketball_stats,
    brute_force.football_projections,
)


@pytest.fixture(scope="module")
def pages(odd_dir):
    return brute_force.parse_page_tables(odd_dir)


@pytest.fixture(scope="module")
def feed_rows(pages):
    return [row for feed in FEEDS for row in feed(pages)]


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (feeds.html_table_extract, brute_force.table_rows),
        (feeds.basketball_projections_feed, brute_force.basketball_projections),
        (feeds.basketball_stats_feed, brute_force.basketball_stats),
        (feeds.football_projections_feed, brute_force.football_projections),
    ],
)
def test_extraction_matches_reference(spark, odd_dir, pages, query, expected):
    assert_same_rows(query(spark, odd_dir), expected(pages))


def test_feed_contract_results_match_reference(
    spark, odd_dir, pages, feed_rows, registry
):
    def get_field_names(page) -> set:
        names = set(page["column_names"]) | (
            {"Team"} if page["endpoint"] in BASKETBALL_LISTS else set()
        )
        if "unnamed: 0_level_0_player" in names:
            names |= {"player_name", "player_team_id"}
        return names - {"unnamed: 0_level_0_player", "misc_fpts"}

    rows_by_feed = group_rows(feed_rows, "run_at", "endpoint")
    expected = []
    for (run_at, endpoint), feed_pages in group_rows(
        pages, "run_at", "endpoint"
    ).items():
        rows, fields = rows_by_feed[run_at, endpoint], registry.fields(endpoint)
        drifted = sum(
            get_field_names(page) != {f.name for f in fields}
            for page in feed_pages
            if page["rows"]
        )
        overlong = sum(
            len(row[f.column] or "") > f.max_width
            for row in rows
            for f in fields
            if f.is_text
        )
        counts = {
            "row_count": len(rows),
            "drifted_pages": drifted,
            "overlong_values": overlong,
        }
        expected.append(
            feed_pages[0]
            | counts
            | {"passed": bool(rows) and not drifted and not overlong}
        )
    assert_same_rows(feed_contract_tests(spark, odd_dir), expected)


def test_page_health_matches_reference(spark, odd_dir, pages):
    expected = [
        feed_pages[0]
        | {
            "pages": len(feed_pages),
            "empty_pages": sum(not page["rows"] for page in feed_pages),
            "table_rows": sum(len(page["rows"]) for page in feed_pages),
            "layouts": len(
                {tuple(page["column_names"]) for page in feed_pages if page["rows"]}
            ),
            "last_arrived_at": max(page["arrived_at"] for page in feed_pages),
        }
        for feed_pages in group_rows(pages, "run_at", "endpoint").values()
    ]
    assert_same_rows(stream_page_health(spark, odd_dir), expected)


def test_unique_pages_are_parsed_without_shuffle(spark, odd_dir, pages, monkeypatch):
    plan_above_first_scan = get_executed_plan(
        feeds.html_table_extract(spark, odd_dir)
    ).split("FileScan")[0]
    assert "MapInArrow" in plan_above_first_scan and "LeftAnti" in plan_above_first_scan
    assert "Exchange" not in plan_above_first_scan
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert_same_rows(
        feeds.html_table_extract(spark, odd_dir), brute_force.table_rows(pages)
    )
