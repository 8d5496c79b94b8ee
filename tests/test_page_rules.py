"""Test the cleaning rules for scraped feeds on small synthetic pages."""

from datetime import datetime

from draftmill.plans.feeds import pages
from draftmill.plans.feeds.stat_lines import clean_seasons
from draftmill.plans.quality.feeds import run_feed_tests
from tests.support import get_executed_plan, make_input_df, values

RUN_AT = datetime(2024, 2, 10, 21)

STAT_HEADER = ["Rk", "Player", "Tm", "G", "FTA"]
STAT_LINES = [
    ["1", "José Núñez", "TOT", "1,204.0", "4.0"],
    ["1", "José Núñez", "BOS", "3", "5.0"],
    STAT_HEADER,
    ["2", "Jose Nunez", "MIA", "2.5", None],
    [None, "Solo", None, None, "-"],
    ["4", None, "MIA", "1", ".5"],
    ["5", None, "BOS", "1", ".6"],
]
CLEAN_LINES = [
    (0, "1", "Jose Nunez", "TOT", 1204, 4.0),
    (3, "2", "Jose Nunez", "MIA", None, 0.0),
    (4, "0.0", "Solo", "0.0", 0, None),
    (5, "4", "0.0", "MIA", 1, 0.5),
]
STAT_COLUMNS = [name.lower() for name in STAT_HEADER]


def make_page(endpoint: str, headers: list[list], rows: list[list], **columns) -> dict:
    def render_rows(table_rows: list[list]) -> str:
        return "".join(
            "<tr>" + "".join(f"<td>{cell or ''}</td>" for cell in row)
            for row in table_rows
        )

    html = f"<table><thead>{render_rows(headers)}</thead>{render_rows(rows)}</table>"
    return {"run_at": RUN_AT, "endpoint": endpoint, "html": html, **columns}


def extract_page_tables(spark, *raw_pages):
    return pages.extract_tables(make_input_df(spark, "feed_pages", raw_pages))


def test_basketball_projections_match_exact_headers_and_deduplicate_pages(spark):
    rows = [
        ["1,685", "9", "Ana Bo (QKF - PG,SG) DTD", ".45", "1"],
        ["—", "9", "Cy (QKF)"],
        [],
    ]
    drifted_page = make_page(
        "pg", [["PTS", "reb", "Player", "FG%", "ADP"]], rows, page_id=1
    )
    feed_df = pages.basketball_projections(
        extract_page_tables(spark, drifted_page, drifted_page)
    )
    assert values(feed_df, "row_idx", "player", "team", "pts", "reb", "fg_pct") == [
        (0, "Ana Bo", "QKF", 1685.0, None, 0.45),
        (1, "Cy", "QKF)", None, None, None),
        (2, None, None, None, None, None),
    ]


def test_football_projections_match_both_header_levels(spark):
    headers = [[None, "Receiving", "RUSHING", "MISC"], ["Player", "YDS", "yds", "FPTS"]]
    rows = [["Bo Reed Jr. KC", "1,024.5", "7", "200"], ["Solo", "-", "0", "1"]]
    feed_df = pages.football_projections(
        extract_page_tables(spark, make_page("wr", headers, rows))
    )
    assert values(
        feed_df,
        "player_name",
        "player_team_id",
        "receiving_yds",
        "rushing_yds",
        "passing_yds",
    ) == [
        ("Bo Reed Jr.", "KC", 1024.5, 7.0, None),
        ("Solo", None, None, 0.0, None),
    ]


def test_stats_are_cleaned_per_page_without_shuffle(spark, registry):
    page = make_page("stats", [STAT_HEADER], STAT_LINES)
    feed_df = pages.basketball_stats(extract_page_tables(spark, page, page), registry)
    assert values(feed_df, "row_idx", *STAT_COLUMNS) == sorted(CLEAN_LINES * 2)
    assert values(feed_df.select("age", "pts").distinct()) == [(None, None)]
    assert "Exchange" not in get_executed_plan(feed_df)


def test_season_sheets_use_same_cleaning_rules_as_stats_pages(spark):
    rows = [{"season": 2024, **dict(zip(STAT_COLUMNS, line))} for line in STAT_LINES]
    assert (
        values(
            clean_seasons(make_input_df(spark, "season_sheets", rows)),
            "row_id",
            *STAT_COLUMNS,
        )
        == CLEAN_LINES
    )


def test_feed_checks_detect_empty_feeds_schema_drift_and_overlong_values(
    spark, registry
):
    header = [field.name for field in registry.fields("pg") if field.name != "Team"]
    tables_df = extract_page_tables(
        spark,
        make_page("pg", [header], [["Ana Bo (QKF - PG)"]]),
        make_page("sg", [header], [["Ana Bo (QKF)"]]),
        make_page("sf", [header[:-1]], [["Ana Bo (QKF - SF)"]]),
        make_page("c", [header[:-1]], []),
        make_page("unregistered", [header], [["Ana Bo"]]),
    )
    results_df = run_feed_tests(
        tables_df, pages.parse_page_feeds(tables_df, registry).values(), registry
    )
    assert values(results_df.drop("run_at")) == [
        ("c", 0, 0, 0, False),
        ("pg", 1, 0, 0, True),
        ("sf", 1, 1, 0, False),
        ("sg", 1, 0, 1, False),
    ]


def test_large_page_is_parsed_without_truncation(spark, registry):
    rows = [
        [str(index), f"Player {index // 2}", "QKF", "1", "2.0"]
        for index in range(60_000)
    ]
    feed_df = pages.basketball_stats(
        extract_page_tables(spark, make_page("stats", [STAT_HEADER], rows)), registry
    )
    assert values(feed_df.selectExpr("count(*)", "max(row_idx)", "sum(fta)")) == [
        (30_000, 59_998, 60_000)
    ]
