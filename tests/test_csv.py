"""Test CSV handling. All file contents are synthetic, and some are deliberately malformed."""

import csv
import io
import random
from datetime import datetime

import pytest

from draftmill.functions.literals import create_local_dataframe
from draftmill.plans.feeds.export import export_runs
from tests.support import values

EDGE_CASE_STRINGS = [
    "",
    None,
    " a ",
    "a\r\nb",
    "\r",
    "\n",
    '"',
    '""',
    'a,"b"',
    "\\",
    '\\"',
    "#x",
    "NA",
    "😀",
    "\t",
]


def files(spark, texts):
    return create_local_dataframe(
        spark, enumerate(texts), "file_id bigint, csv_text string"
    )


def test_reexport_overwrites_and_returns_only_exported_runs(
    spark, tmp_path, many_partitions
):
    first_run = datetime(2024, 3, 10, 2, 30, 0, 7)
    second_run = datetime(2024, 3, 11)
    schema = "run_at timestamp_ntz, row_id bigint, name string"
    export_runs(
        create_local_dataframe(
            spark, [(first_run, 9, ""), (second_run, 9, "old")], schema
        ),
        ["row_id"],
        str(tmp_path),
    )
    replacement_df = create_local_dataframe(
        spark, [(second_run, 5, " x ")] * 50 + [(second_run, 1, "\\")], schema
    )
    assert values(export_runs(replacement_df, ["row_id"], str(tmp_path))) == [
        (second_run, 0, 1, "\\"),
        *((second_run, index, 5, " x ") for index in range(1, 51)),
    ]
    assert len(list(tmp_path.glob("run_at=*"))) == 2
