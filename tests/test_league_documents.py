"""Test league document parsing. All documents are synthetic, and some are deliberately corrupted."""

import json

from draftmill.sources.league_documents import (
    parse_documents,
    explode_rosters,
    get_invalid_documents,
)
from tests.support import make_input_df, values

VALID_DOCUMENT = json.dumps(
    {
        "season": 2024,
        "teams": [{"team_name": "Otters", "roster": ["Player(Ada Stone)"]}],
    }
)
ROSTER_COLUMNS = (
    "team_idx",
    "slot_idx",
    "fantasy_team_name",
    "owner_name",
    "player_name",
)


def parse(spark, *json_texts):
    return parse_documents(
        make_input_df(
            spark, "league_documents", [{"json_text": text} for text in json_texts]
        )
    )


def test_explode_rosters_preserves_team_and_slot_indexes(spark):
    teams = [
        {"team_name": "Herons", "roster": []},
        None,
        {
            "team_name": ' "É"\n',
            "owner_name": "Kim",
            "wins": 3,
            "roster": ["Player(Bo)", None, "", "Player(Bo)"],
        },
        {"roster": None},
    ]
    assert values(
        explode_rosters(parse(spark, json.dumps({"teams": teams}))), *ROSTER_COLUMNS
    ) == [
        (2, slot, ' "É"\n', "Kim", name)
        for slot, name in enumerate(["Bo", None, "", "Bo"])
    ]


def test_invalid_documents_produce_no_rows_and_are_reported(spark):
    malformed = [
        "",
        "<h1>Try later</h1>",
        VALID_DOCUMENT[:-1],
        VALID_DOCUMENT + " x",
        VALID_DOCUMENT + "}",
        VALID_DOCUMENT + "]}",
        VALID_DOCUMENT + VALID_DOCUMENT,
    ]
    malformed += [
        f"{VALID_DOCUMENT},{VALID_DOCUMENT}",
        VALID_DOCUMENT.replace('"', "'"),
        VALID_DOCUMENT.replace(')"]', ')",]'),
    ]
    malformed += [
        VALID_DOCUMENT.replace("2024", "NaN"),
        VALID_DOCUMENT.replace("2024", "Infinity"),
        VALID_DOCUMENT + '], "x": [1',
    ]
    malformed += [
        VALID_DOCUMENT + '], "complete": true} junk',
        VALID_DOCUMENT + ', {"seal": "1"}]} junk',
        '1], "sealed": [{}, ' + VALID_DOCUMENT,
    ]
    without_rosters = [
        '{"error": "league is private"}',
        '{"teams": []}',
        '{"teams": [{"roster": []}]}',
        "null",
        f"[{VALID_DOCUMENT}]",
    ]
    expected_errors = (
        {None: "no_text"}
        | dict.fromkeys(malformed, "invalid_json")
        | dict.fromkeys(without_rosters, "no_rosters")
    )
    parsed_df = parse(spark, *expected_errors)
    assert explode_rosters(parsed_df).isEmpty()
    assert values(get_invalid_documents(parsed_df), "doc_id", "problem") == list(
        enumerate(expected_errors.values())
    )


def test_field_type_mismatch_does_not_drop_other_teams(spark):
    teams = [
        {"team_name": "Herons", "roster": "none"},
        {"team_name": "Otters", "roster": ["Player(Bo)"]},
    ]
    rosters_df = explode_rosters(parse(spark, json.dumps({"teams": teams})))
    assert values(rosters_df, *ROSTER_COLUMNS) == [(1, 0, "Otters", None, "Bo")]


def test_large_document_is_parsed_without_truncation(spark):
    teams = [
        {"team_name": f"team {index}", "roster": ["Player(Bo)"]}
        for index in range(50_000)
    ]
    teams.append({"team_name": "hoarders", "roster": ["Player(Ada)"] * 200_000})
    rosters_df = explode_rosters(parse(spark, json.dumps({"teams": teams})))
    summary_df = rosters_df.selectExpr(
        "count(player_name)", "max(team_idx)", "max(slot_idx)", "min(fantasy_team_name)"
    )
    assert values(summary_df) == [(250_000, 50_000, 199_999, "hoarders")]
