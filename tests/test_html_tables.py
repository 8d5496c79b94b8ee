"""Test HTML table parsing. All markup is synthetic, and much of it is deliberately malformed."""

from html import escape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from draftmill.sources.html_tables import parse_page_tables, read_first_table

SIMPLE_HTML = "<table><tr><th>A<th>B<tr><td>1<td>2</table>"
SIMPLE_TABLE = (["A", "B"], [["1", "2"]])


@pytest.mark.parametrize(
    "noise",
    [
        "<!-- <table><tr><td>old</td></tr></table> -->",
        "<script>if (a < 2) show('<table><tr><td>x')</script>",
        "<STYLE>p::after { content: '<table><td>x' }</STYLE>",
        "<table STYLE='color: red; DISPLAY : none'><tr><td><table><tr><td>offer</table></table>",
        "<table><tr><td>&nbsp;</td><td> </td></tr></table>",
        '<p title="<table><td>x">1 < 2</p></table>',
    ],
)
def test_reads_first_visible_non_empty_table(noise):
    assert (
        read_first_table(noise + SIMPLE_HTML + "<table><tr><td>later</table>")
        == SIMPLE_TABLE
    )


@pytest.mark.parametrize(
    "html",
    ["", "<h1>Too many requests</h1>", "<table>", "<td>stray", "<!-- " + SIMPLE_HTML],
)
def test_page_without_table_returns_empty_result(html):
    assert read_first_table(html) == ([], [])


def test_handles_uppercase_tags_and_omitted_end_tags():
    assert (
        read_first_table("<TABLE><THEAD><TR><TD>A<TD>B<TBODY><TD ALIGN=left>1<TD>2")
        == SIMPLE_TABLE
    )


def test_display_none_outside_style_attribute_is_ignored():
    assert (
        read_first_table(
            SIMPLE_HTML.replace("<table>", '<table title="style=display:none">')
        )
        == SIMPLE_TABLE
    )


def test_cell_text_is_cleaned():
    cells_html = '<td title="a > b"> <a>Jos&eacute;</a><br/>&nbsp;<i>O&#x27;B</i><!-- x -->o\n</td> stray <td>1,024'
    assert read_first_table(f"<table><tr><th>A<th>B<tr>{cells_html}</table>")[1] == [
        ["José O'Bo", "1,024"]
    ]


def test_rows_are_padded_or_truncated_and_repeated_headers_are_kept():
    rows_html = "<tr><td>1<tr><th>A<th>B<tr></tr><tr><td>1<td><td>3"
    expected = [["1", None], ["A", "B"], [None, None], ["1", None]]
    assert read_first_table(f"<table><tr><th>A<th>B{rows_html}</table>")[1] == expected


def test_rowspan_and_colspan_repeat_cell_values():
    rows_html = (
        "<tr><td colspan=2>x<td ROWSPAN='3'>y<tr><td rowspan=9>1<tr><td colspan=no>2"
    )
    expected = [["x", "x", "y"], ["1", None, "y"], ["1", "2", "y"]]
    assert (
        read_first_table(f"<table><tr><th>A<th>B<th>C{rows_html}</table>")[1]
        == expected
    )


def test_header_rowspan_extends_into_body():
    assert read_first_table("<table><tr><th rowspan=2>A<th>B<tr><td>1") == (
        ["A", "B"],
        [["A", "1"]],
    )


def test_very_large_spans_are_expanded():
    _, rows = read_first_table(
        "<table><tr><th>A<th>B<tr><td rowspan=70000>x" + "<td>y<tr>" * 70_000 + "<td>z"
    )
    assert rows == [["x", "y"]] * 70_000 + [["z", None]]
    huge_span = "9" * 5000
    headers, rows = read_first_table(
        f"<table><tr><th colspan=1500>A<tr><td colspan={huge_span} rowspan={huge_span}>x<tr>"
    )
    assert headers == ["A"] * 1500 and rows == [["x"] * 1500] * 2


def test_oversized_header_is_flagged(spark):
    pages_df = spark.range(1).selectExpr(
        "'<table><tr><th colspan=9000000000>A<tr><td>1' AS html"
    )
    assert tuple(parse_page_tables(pages_df).first()) == ([], [], True)


def test_multi_level_headers_are_flattened():
    header_html = "<thead><tr><td></td><th colspan=2>RUSHING</tr><tr><th>Player<th>ATT<th></tr></thead>"
    headers, _ = read_first_table(f"<table>{header_html}<tr><td>Bo</table>")
    assert headers == [
        "unnamed: 0_level_0_player",
        "rushing_att",
        "rushing_unnamed: 2_level_1",
    ]


def test_nested_table_is_flattened_into_cell_text():
    nested_html = "<td>a <table><tr><td>b</td></tr></table> c<td>2"
    assert read_first_table(f"<table><tr><th>A<th>B<tr>{nested_html}</table>")[1] == [
        ["a b c", "2"]
    ]


texts = st.text(max_size=8).map(lambda text: " ".join(text.split()) or None)


@settings(database=None, deadline=None)
@given(st.lists(st.lists(texts, min_size=2, max_size=2), max_size=5))
def test_rendered_table_round_trips(rows):
    body_html = "".join(
        "<tr>" + "".join(f"<td>{escape(cell or '')}</td>" for cell in row)
        for row in rows
    )
    assert read_first_table(f"<table><tr><th>A<th>B{body_html}</table>") == (
        ["A", "B"],
        rows,
    )


fragments = "<table> </table> <tr> </tr> <td> </td> <th> <thead> </thead> x < ' <!-- -->".split()


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*fragments, "<td rowspan=2 colspan=2>", "<td a='"]),
        max_size=25,
    )
)
def test_row_width_matches_header_for_arbitrary_markup(html_fragments):
    headers, rows = read_first_table("<table>" + "".join(html_fragments))
    assert all(len(row) == len(headers) for row in rows)
