"""Test streaming jobs with out-of-order data and micro-batch replay after a crash."""

import json
import random
from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from draftmill.streaming import basketball, football, monitors
from draftmill.streaming.batches import process_available_batches
from draftmill.streaming.replay import stream_table
from tests.support import (
    assert_same_rows,
    make_input_df,
    run_reference_sql,
    sample_dir,
    get_file_mtimes,
    values,
)

JOBS = {
    "stream_lake_history": (basketball.follow_lake_history, ["lake_files"]),
    "stream_basketball_scores": (
        basketball.follow_scores,
        ["basketball_projections", "basketball_stats"],
    ),
    "stream_football_history": (football.follow_history, ["football_rankings"]),
    "stream_football_benchmarks": (football.follow_benchmarks, ["football_rankings"]),
    "stream_projection_alerts": (football.follow_alerts, ["football_rankings"]),
    "stream_current_rosters": (football.follow_rosters, ["league_documents"]),
    "stream_delivery_monitor": (monitors.follow_deliveries, ["basketball_projections"]),
}


def delete_last_commit(warehouse) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the last batch's writes."""
    [commits_dir] = Path(warehouse.root.uri).glob("checkpoints/*/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_with_out_of_order_data_and_batch_replay(
    spark, warehouse, tmp_path, name
):
    job, tables = JOBS[name]
    data_dir = sample_dir("sf0.001")
    rng = random.Random(11)
    sources = {table: pq.read_table(f"{data_dir}/{table}.parquet") for table in tables}
    batch_assignments = {
        table: [rng.randrange(2) for _ in range(sources[table].num_rows)]
        for table in tables
    }
    for batch_id in range(2):
        for table in tables:
            (tmp_path / table).mkdir(exist_ok=True)
            batch = sources[table].filter(
                [assigned_id == batch_id for assigned_id in batch_assignments[table]]
            )
            pq.write_table(batch, tmp_path / table / f"{batch_id}.parquet")
        streams = [
            stream_table(spark, str(tmp_path / table), table) for table in tables
        ]
        job(*streams, warehouse)
    delete_last_commit(warehouse)
    assert_same_rows(job(*streams, warehouse), run_reference_sql(data_dir, name))


def deliver_and_run(spark, warehouse, base_dir, table, job, rows):
    make_input_df(spark, table, rows).write.mode("append").parquet(
        str(base_dir / "inbox")
    )
    return job(stream_table(spark, str(base_dir / "inbox"), table), warehouse)


def test_micro_batches_keep_aqe_enabled_for_skew_handling(spark, warehouse, tmp_path):
    aqe_settings = []

    def record_aqe_setting(batch_df, _):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    deliver_and_run(
        spark,
        warehouse,
        tmp_path,
        "league_rosters",
        lambda df, _: process_available_batches(
            df, warehouse, "probe", record_aqe_setting
        ),
        [{}],
    )
    assert aqe_settings == ["true"]


def test_late_rows_retract_and_emit_alerts(spark, warehouse, tmp_path):
    def run_alerts(*observations):
        rows = [
            {
                "row_id": row_id,
                "run_at": datetime(2024, 2, day),
                "player_id": 1,
                "ppr_projs": points,
            }
            for row_id, day, points in observations
        ]
        alerts_df = deliver_and_run(
            spark,
            warehouse,
            tmp_path,
            "football_rankings",
            football.follow_alerts,
            rows,
        )
        return values(alerts_df, "previous_ppr", "ppr_projs")

    assert run_alerts((5, 1, 100.0), (6, 9, 112.0)) == [(100.0, 112.0)]
    assert run_alerts((8, 4, 106.0)) == []
    assert run_alerts((7, 4, 110.0)) == [(100.0, 110.0)]
    assert run_alerts() == [(100.0, 110.0)]


def test_alerts_compare_with_last_observation_after_gap(spark, warehouse, tmp_path):
    for observations in ([(1, 1, 100.0), (2, 2, 50.0), (3, 2, 50.0)], [(4, 1, 80.0)]):
        rows = [
            {"run_at": datetime(2024, 2, day), "player_id": player, "ppr_projs": points}
            for day, player, points in observations
        ]
        alerts_df = deliver_and_run(
            spark,
            warehouse,
            tmp_path,
            "football_rankings",
            football.follow_alerts,
            rows,
        )
    assert values(alerts_df) == [
        (1, datetime(2024, 2, 4), datetime(2024, 2, 1), 100.0, 80.0, -20.0)
    ]


def test_pages_are_deduplicated_across_batches(spark, warehouse, tmp_path):
    page = {
        "page_id": 1,
        "run_at": datetime(2024, 2, 1),
        "endpoint": "pg",
        "html": "<table><th>A<tr><td>1",
    }
    for pages in ([page], [page, page | {"page_id": 2, "html": None}]):
        deliver_and_run(
            spark, warehouse, tmp_path, "feed_pages", monitors.follow_page_health, pages
        )
    delete_last_commit(warehouse)
    health_df = deliver_and_run(
        spark, warehouse, tmp_path, "feed_pages", monitors.follow_page_health, []
    )
    assert values(health_df, "pages", "empty_pages", "table_rows", "layouts") == [
        (2, 1, 1, 1)
    ]


def count_written_rows(root, mtimes_before: dict) -> int:
    new_files = get_file_mtimes(root).keys() - mtimes_before.keys()
    return sum(
        pq.read_metadata(path).num_rows
        for path in new_files
        if path.suffix == ".parquet"
    )


def test_late_row_updates_alerts_incrementally(spark, warehouse, tmp_path):
    rows = [
        {"run_at": datetime(2024, 2, day), "player_id": player, "ppr_projs": 100.0}
        for day in (1, 3, 4, 5)
        for player in range(50)
    ]
    deliver_and_run(
        spark, warehouse, tmp_path, "football_rankings", football.follow_alerts, rows
    )
    mtimes_before = get_file_mtimes(warehouse.root.uri)
    late_rows = [{"run_at": datetime(2024, 2, 2), "player_id": 7, "ppr_projs": 50.0}]
    alerts_df = deliver_and_run(
        spark,
        warehouse,
        tmp_path,
        "football_rankings",
        football.follow_alerts,
        late_rows,
    )
    assert (
        values(alerts_df, "change_pct") == [(-50.0,), (100.0,)]
        and count_written_rows(warehouse.root.uri, mtimes_before) == 3
    )


def test_compaction_preserves_rosters_and_other_batches_write_incrementally(
    spark, warehouse, tmp_path
):
    job = partial(football.follow_rosters, compact_every=2)
    written_counts = []
    for league, day in ((1, 5), (2, 5), (2, 6)):
        json_text = json.dumps({"teams": [{"roster": [f"Player(day {day})"]}]})
        document = {
            "run_at": datetime(2024, 2, day),
            "league_id": league,
            "json_text": json_text,
        }
        mtimes_before = get_file_mtimes(warehouse.root.uri)
        rosters_df = deliver_and_run(
            spark, warehouse, tmp_path, "league_documents", job, [document]
        )
        written_counts.append(count_written_rows(warehouse.root.uri, mtimes_before))
    assert values(rosters_df, "league_id", "player_name") == [
        (1, "day 5"),
        (2, "day 6"),
    ] and written_counts == [1, 3, 1]
