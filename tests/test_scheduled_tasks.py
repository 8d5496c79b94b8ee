"""Test individually scheduled tasks that process one date and share state only through storage."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from draftmill.cli import main
from draftmill.plans.football.queries import football_task_chain
from draftmill.plans.football.tasks import FootballTasks
from tests.brute_force import group_rows
from tests.support import run_reference_sql, sample_dir, get_file_mtimes, values

TOTAL_COLUMNS = {
    "total_ppr_vor": "ppr_vor",
    "total_half_ppr_vor": "half_ppr_vor",
    "total_one_day_delta": "ppr_one_day_projection_delta",
}


def expected_roster_rows(data_dir: str) -> list[dict]:
    documents = pq.read_table(f"{data_dir}/page_league_documents.parquet")
    rosters = run_reference_sql(
        sample_dir("sf0.001"), "league_rosters_feed", league_documents=documents
    )
    return [row | {"endpoint": "league"} for row in rosters.to_pylist()]


def test_football_tasks_run_in_order_and_require_upstream_outputs(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("draftmill.cli.build_session", lambda: spark)
    data_dir = sample_dir("sf0.001")
    root = warehouse.root.uri
    run_key, rosters = max(group_rows(expected_roster_rows(data_dir), "run_at").items())

    def run_task(task: str) -> None:
        main(
            [
                "task",
                "football-pages",
                task,
                "--data",
                data_dir,
                "--root",
                root,
                "--date",
                str(run_key[0].date()),
            ]
        )

    downstream_tasks = {
        "land": "stage",
        "stage": "players",
        "players": "history",
        "history": "valuations",
    }
    for task in (
        "land",
        "stage",
        "teams",
        "players",
        "benchmarks",
        "history",
        "valuations",
    ):
        if task in downstream_tasks:
            mtimes_before = get_file_mtimes(root)
            with pytest.raises(FileNotFoundError):
                run_task(downstream_tasks[task])
            assert get_file_mtimes(root) == mtimes_before
        run_task(task)
    teams_df = FootballTasks.from_tables(spark, data_dir, root).team_values()
    assert {row.league_id for row in teams_df.collect()} == {
        row["league_id"] for row in rosters
    }
