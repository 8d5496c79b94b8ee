"""Test late-arriving data: a partial load, then a full load into the same warehouse, must match a single full run."""

import re
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from draftmill.functions.dates import is_run
from draftmill.operators.runs import list_runs
from draftmill.plans.basketball import models
from draftmill.plans.basketball.jobs import BasketballDailyJob
from draftmill.plans.basketball.queries import basketball_valuations
from draftmill.plans.football.jobs import FootballDailyJob
from draftmill.plans.football.queries import football_valuations
from draftmill.plans.late_rows import SPORTS, HistoryBackfill, late_row_catch_up
from draftmill.sources.tables import read_table
from tests.brute_force import group_rows
from tests.support import (
    assert_same_rows,
    make_input_df,
    run_reference_sql,
    sample_dir,
    get_file_mtimes,
)


def get_written_partitions(directory, previous_mtimes: dict) -> set[str]:
    changed_files = get_file_mtimes(directory).items() - previous_mtimes.items()
    return {
        day
        for path, _ in changed_files
        for day in re.findall(r"projection_date=([0-9-]+)", str(path))
    }


def expected_change_log(sport: str, before: pa.Table, after: pa.Table) -> list[dict]:
    build_class, _, score_column = SPORTS[sport]
    old_groups, new_groups = (
        group_rows(history.to_pylist(), "projection_date", build_class.history_key)
        for history in (before, after)
    )

    def sum_scores(rows: list[dict]) -> float | None:
        return (
            sum(scores)
            if (
                scores := [
                    row[score_column] for row in rows if row[score_column] is not None
                ]
            )
            else None
        )

    return [
        {
            "sport": sport,
            "projection_date": day,
            "player_key": None if key is None else str(key),
            "change_type": "updated" if old_groups[day, key] else "inserted",
            "rows_before": len(old_groups[day, key]),
            "rows_after": len(rows),
            "pts_before": sum_scores(old_groups[day, key]),
            "pts_after": sum_scores(rows),
        }
        for (day, key), rows in new_groups.items()
        if sorted(map(repr, rows)) != sorted(map(repr, old_groups[day, key]))
    ]


def test_change_log_matches_history_diff(spark, odd_dir, warehouse):
    change_log_df = late_row_catch_up(spark, odd_dir, warehouse.root.uri)
    expected = []
    for sport, (_, table_names, _) in SPORTS.items():
        tables = {
            name: pq.read_table(f"{odd_dir}/{name}.parquet") for name in table_names
        }
        cutoff = pc.max(tables[table_names[0]]["run_at"]).as_py() + timedelta(hours=1)
        on_time_tables = {
            name: table.filter(pc.field("arrived_at") <= cutoff)
            for name, table in tables.items()
        }
        before, after = (
            run_reference_sql(odd_dir, f"{sport}_history", **inputs)
            for inputs in (on_time_tables, tables)
        )
        assert_same_rows(
            warehouse.partitioned_table(sport, "history", "projection_date").read(),
            after,
        )
        expected += expected_change_log(sport, before, after)
    assert_same_rows(change_log_df, pa.Table.from_pylist(expected))

    mtimes = get_file_mtimes(warehouse.root.uri)
    assert HistoryBackfill.from_tables(spark, odd_dir).run(warehouse).isEmpty()
    assert get_file_mtimes(warehouse.root.uri) == mtimes


@pytest.mark.parametrize(
    "sport, query",
    [("basketball", basketball_valuations), ("football", football_valuations)],
)
def test_valuations_keep_full_history_and_rewrite_only_partitions_with_late_rows(
    spark, warehouse, sport, query
):
    data_dir = sample_dir("sf0.001")
    root = warehouse.root.uri
    build_class, table_names, _ = SPORTS[sport]
    *complete_dfs, late_source_df = (
        read_table(spark, data_dir, name) for name in table_names
    )
    earliest_run = list_runs(late_source_df)[0]
    build = build_class.catch_up(
        warehouse,
        [
            *complete_dfs,
            late_source_df.filter(~is_run(earliest_run) | (col("row_id") % 2 == 0)),
        ],
    )
    mtimes = get_file_mtimes(build.run(resume=True).warehouse.root.uri)

    assert_same_rows(
        query(spark, data_dir, root), run_reference_sql(data_dir, f"{sport}_valuations")
    )
    assert_same_rows(
        build.read("history"), run_reference_sql(data_dir, f"{sport}_history")
    )
    assert get_written_partitions(root, mtimes) == {str(earliest_run.date())}
    mtimes = get_file_mtimes(root)
    query(spark, data_dir, root)
    assert get_file_mtimes(root) == mtimes


def test_football_daily_job_backfills_late_rankings_and_documents(spark, tmp_path):
    data_dir = sample_dir("sf0.001")
    rankings_df, documents_df = (
        read_table(spark, data_dir, name)
        for name in ("football_rankings", "league_documents")
    )
    earliest_run, *_, latest_run = list_runs(rankings_df)
    partial_rankings_df = rankings_df.filter(
        ~is_run(earliest_run) | (col("row_id") % 2 == 0)
    )
    assert (
        FootballDailyJob(
            partial_rankings_df, documents_df.filter(~is_run(latest_run)), str(tmp_path)
        )
        .run()
        .run_at
        < latest_run
    )

    for available_rankings_df, backfilled_run in (
        (partial_rankings_df, latest_run),
        (rankings_df, earliest_run),
    ):
        mtimes = get_file_mtimes(tmp_path)
        build = FootballDailyJob(
            available_rankings_df, documents_df, str(tmp_path)
        ).run()
        assert get_written_partitions(tmp_path, mtimes) == {str(backfilled_run.date())}
    for model in ("history", "valuations"):
        assert_same_rows(
            build.read(model), run_reference_sql(data_dir, f"football_{model}")
        )


def test_basketball_daily_job_backfills_late_pages(spark, tmp_path, registry):
    pages_df = read_table(spark, sample_dir(), "feed_pages")
    BasketballDailyJob(
        pages_df.filter("page_id % 30 <> 7"), registry, str(tmp_path)
    ).run()
    incremental_build, full_build = (
        BasketballDailyJob(pages_df, registry, root).run()
        for root in (str(tmp_path), None)
    )
    for model in ("history", "valuations"):
        assert_same_rows(incremental_build.read(model), full_build.read(model))


def test_duplicate_inputs_do_not_fan_out_into_history(spark):
    row = {
        "run_at": datetime(2024, 2, 10),
        "endpoint": "overall",
        "player": "Ada Stone",
        "fga": 9.0,
    }
    projections_df = make_input_df(spark, "basketball_projections", [row] * 2000)
    stats_df = make_input_df(
        spark,
        "basketball_stats",
        [row | {"player": f"Ada Stone {index}"} for index in range(2000)],
    )
    assert models.distinct_players(projections_df, stats_df).count() == 1
