import random
from collections import defaultdict

import pytest

from draftmill.llm.line_dedup import drop_common_lines
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, values

FOOTER = "All Rights Reserved, Ever"


def brute_force(rows: list[tuple], keep_last: bool) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in text.split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    common_lines = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    results = []
    for doc_id, text in rows:
        lines = text.split("\n")
        retained_lines = [
            line
            for line in lines
            if normalize(line) not in common_lines
            or (keep_last and common_lines[normalize(line)] == doc_id)
        ]
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


@pytest.mark.parametrize("keep_last", [True, False])
def test_drop_common_lines_matches_brute_force(spark, many_partitions, keep_last):
    rng = random.Random(2)
    line_pool = [
        " ".join(generate_words(rng, rng.randint(0, 7), rng.choice(["west", "south"])))
        for _ in range(400)
    ]
    formatters = [
        str,
        str,
        str.upper,
        " {}\r".format,
        "\t{}\x0b\x0c".format,
        "\xa0{}".format,
    ]
    rows = [
        (
            doc_id,
            "\n".join(
                [
                    FOOTER,
                    *(
                        rng.choice(formatters)(line)
                        for line in rng.choices(line_pool, k=8)
                    ),
                ]
            ),
        )
        for doc_id in range(200)
    ]
    assert values(
        drop_common_lines(documents(spark, rows), keep_last=keep_last)
    ) == brute_force(rows, keep_last)


def test_thresholds_count_code_points_and_distinct_documents(spark):
    short = "é" * 18 + "😀"
    long = "é" * 19 + "😀"
    doc_lines = [
        [short, long, FOOTER, FOOTER],
        [long, short, FOOTER],
        [long, short, long],
    ]
    rows = [(doc_id, "\n".join(lines)) for doc_id, lines in enumerate(doc_lines, 1)]
    assert values(drop_common_lines(documents(spark, rows)), "doc_id", "text") == [
        (1, f"{short}\n{FOOTER}\n{FOOTER}"),
        (2, f"{short}\n{FOOTER}"),
        rows[2],
    ]


def test_handles_edge_case_rows(spark):
    duplicate_row = (5, "one row that is delivered three times")
    rows = [
        (1, None),
        (2, ""),
        (None, FOOTER),
        (3, f"{FOOTER}\nx\n" * 100_000),
        (4, FOOTER),
        *[duplicate_row] * 3,
    ]
    assert values(drop_common_lines(documents(spark, rows))) == [
        (None, "", 1, 1),
        (1, None, 1, 0),
        (2, "", 1, 0),
        (3, "x\n" * 100_000, 200_001, 100_000),
        (4, FOOTER, 1, 0),
        *[(*duplicate_row, 1, 0)] * 3,
    ]


def test_preserves_other_columns_and_uses_no_python_udfs(spark):
    result = drop_common_lines(
        with_conflicting_columns(
            documents(spark, [(doc_id, FOOTER) for doc_id in range(3)]), "n_dropped"
        )
    )
    assert_conflicting_columns_preserved(result)
    assert values(result, "doc_id", "n_dropped") == [(0, 1), (1, 1), (2, 0)]
    assert not any(
        keyword in get_executed_plan(result)
        for keyword in ("Python", "Pandas", "Arrow")
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(documents(spark, [])).isEmpty()
