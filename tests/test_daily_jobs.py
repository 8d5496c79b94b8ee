from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from draftmill.functions.dates import is_run
from draftmill.plans.basketball.jobs import BasketballBuild, BasketballDailyJob
from draftmill.plans.basketball.queries import basketball_daily_run
from draftmill.plans.football import from_pages
from draftmill.plans.football.jobs import FootballBuild, FootballDailyJob, RankingsBuild
from draftmill.plans.football.queries import (
    football_daily_run,
    football_pages_to_valuations,
)
from draftmill.schemas import BASKETBALL_ENDPOINTS
from draftmill.sources.tables import read_table
from draftmill.sources.warehouse import REPORTS, STAGING
from tests import brute_force
from tests.brute_force import group_rows
from tests.support import (
    assert_same_rows,
    make_input_df,
    run_reference_sql,
    read_input_records,
    sample_dir,
    get_file_mtimes,
    values,
)


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, pq.read_schema(f"{sample_dir()}/{table_name}.parquet")
    )


def with_roster_counts(valuations: pa.Table, rosters: list[dict]) -> list[dict]:
    entries_by_player = group_rows(
        (row for row in rosters if row["player_name"]), "player_name"
    )
    return [
        row | {"roster_entries": len(entries_by_player[row["player_name"],])}
        for row in valuations.to_pylist()
    ]


def test_basketball_from_pages_to_valuations(spark, odd_dir, warehouse):
    pages = brute_force.parse_page_tables(odd_dir)
    projections = brute_force.basketball_projections(pages)
    stats = brute_force.basketball_stats(pages)
    run_succeeded = {
        run_at: {row["endpoint"] for row in rows} == set(BASKETBALL_ENDPOINTS)
        for (run_at,), rows in group_rows(projections + stats, "run_at").items()
    }
    staged = {
        name: to_arrow_table(
            name, [row for row in rows if run_succeeded[row["run_at"]]]
        )
        for name, rows in {
            "basketball_projections": projections,
            "basketball_stats": stats,
        }.items()
    }
    valuations = basketball_daily_run(spark, odd_dir, warehouse.root.uri)
    assert_same_rows(
        valuations, run_reference_sql(odd_dir, "basketball_valuations", **staged)
    )
    build = BasketballBuild.of_staged_run(warehouse)
    assert_same_rows(
        build.read("history"),
        run_reference_sql(odd_dir, "basketball_history", **staged),
    )
    run_log = warehouse.table(REPORTS, "basketball_runs").read()
    assert values(run_log, "run_at", "succeeded") == sorted(run_succeeded.items())
    assert not all(run_succeeded.values())
    assert (
        not warehouse.table(REPORTS, "basketball_feeds")
        .read()
        .filter("drifted_pages > 0")
        .isEmpty()
    )


def test_football_from_rankings_to_valuations(spark, odd_dir, warehouse):
    rosters = run_reference_sql(odd_dir, "league_rosters_feed").to_pylist()
    _, latest_rosters = max(group_rows(rosters, "run_at").items())
    expected = with_roster_counts(
        run_reference_sql(odd_dir, "football_valuations"), latest_rosters
    )
    assert_same_rows(football_daily_run(spark, odd_dir, warehouse.root.uri), expected)
    build = FootballBuild.of_staged_run(warehouse)
    assert_same_rows(
        build.read("history"), run_reference_sql(odd_dir, "football_history")
    )
    expected_teams = run_reference_sql(
        odd_dir,
        "football_teams",
        league_rosters=to_arrow_table("league_rosters", latest_rosters),
    )
    assert_same_rows(build.read("teams"), expected_teams)


def test_football_valuations_match_for_stat_pages_and_equivalent_rankings(
    spark, odd_dir
):
    player_ids, rankings = {}, []
    for row in brute_force.football_projections(brute_force.parse_page_tables(odd_dir)):
        ppr = sum(
            weight * (row[name] or 0) for name, weight in from_pages.PPR_WEIGHTS.items()
        )
        scores = {
            "ppr_projs": round(ppr, 6),
            "half_ppr_projs": round(ppr - (row["receiving_rec"] or 0) / 2, 6),
        }
        player = {
            "player_id": player_ids.setdefault(row["player_name"], len(player_ids)),
            "player_owned_avg": 100.0,
        }
        if row["player_name"] is not None:
            rankings.append(
                row | scores | player | {"player_position_id": row["endpoint"].upper()}
            )
    valuations = run_reference_sql(
        odd_dir,
        "football_valuations",
        football_rankings=to_arrow_table("football_rankings", rankings),
    )
    documents = pq.read_table(f"{odd_dir}/page_league_documents.parquet")
    rosters = run_reference_sql(
        odd_dir, "league_rosters_feed", league_documents=documents
    ).to_pylist()
    expected = with_roster_counts(
        valuations, max(group_rows(rosters, "run_at").items())[1]
    )
    assert any(row["roster_entries"] for row in expected)
    assert_same_rows(football_pages_to_valuations(spark, odd_dir), expected)


def test_incremental_runs_with_failure_and_rerun_match_full_build(
    spark, tmp_path, monkeypatch
):
    data_dir = sample_dir("sf0.001")
    job = FootballDailyJob.from_tables(spark, data_dir, str(tmp_path))
    run_dates = sorted(
        {
            row["run_at"].date()
            for row in read_input_records(data_dir, "football_rankings")
        }
    )
    assert job.run(run_dates[-2]).run_at.date() == run_dates[-2]

    def simulate_failure(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(FootballBuild, "valuations", simulate_failure)
        job.run()
    for redo in (False, True):
        build = job.run(redo=redo)
        assert_same_rows(
            build.read("valuations"), run_reference_sql(data_dir, "football_valuations")
        )
        assert_same_rows(
            build.read("history"), run_reference_sql(data_dir, "football_history")
        )
    assert values(job.report("feeds").read().select("run_at").distinct()) == values(
        job.run_log.read(), "run_at"
    )

    files_before = set(tmp_path.rglob("*"))
    job.run()
    assert set(tmp_path.rglob("*")) == files_before


def test_rankings_and_pages_jobs_can_share_warehouse_root(spark, tmp_path):
    data_dir = sample_dir("sf0.001")
    expected = football_daily_run(spark, data_dir, str(tmp_path)).toArrow()
    mtimes_before = get_file_mtimes(tmp_path)
    football_pages_to_valuations(spark, data_dir, str(tmp_path))
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()
    assert_same_rows(football_daily_run(spark, data_dir, str(tmp_path)), expected)


def test_run_with_empty_feed_leaves_staging_and_models_unchanged(spark, tmp_path):
    data_dir = sample_dir("sf0.001")
    rankings = read_input_records(data_dir, "football_rankings")
    *_, successful_run, failed_run = sorted({row["run_at"] for row in rankings})
    documents = read_table(spark, data_dir, "league_documents").filter(
        ~is_run(failed_run)
    )
    job = FootballDailyJob(
        read_table(spark, data_dir, "football_rankings"), documents, str(tmp_path)
    )
    earlier_rankings = to_arrow_table(
        "football_rankings", [row for row in rankings if row["run_at"] != failed_run]
    )
    expected = run_reference_sql(
        data_dir, "football_valuations", football_rankings=earlier_rankings
    )
    assert_same_rows(job.run().read("valuations"), expected)
    assert values(job.run_log.read().filter("NOT succeeded").drop("arrivals")) == [
        (failed_run, False, ["league"])
    ]
    assert values(
        job.warehouse.table(STAGING, "qb").read().select("run_at").distinct()
    ) == [(successful_run,)]


def test_models_are_empty_without_successful_run(spark, tmp_path, registry):
    page = {
        "run_at": datetime(2024, 2, 10),
        "endpoint": "pg",
        "html": "<h1>Too many requests</h1>",
    }
    job = BasketballDailyJob(
        make_input_df(spark, "feed_pages", [page]), registry, str(tmp_path)
    )
    assert job.run(date(2024, 2, 10)).read("valuations").isEmpty()


def test_backfilling_one_day_leaves_other_partitions_untouched(spark, warehouse):
    data_dir = sample_dir("sf0.001")
    rankings = [read_table(spark, data_dir, "football_rankings")]
    *earlier_dates, latest_date = sorted(
        {
            row["run_at"].date()
            for row in read_input_records(data_dir, "football_rankings")
        }
    )
    files_before = set(
        RankingsBuild.backfill(warehouse, rankings, earlier_dates).inputFiles()
    )
    backfilled = RankingsBuild.backfill(warehouse, rankings, [latest_date])
    assert files_before < set(backfilled.inputFiles())
    assert_same_rows(
        backfilled, run_reference_sql(data_dir, "football_valuations_backfill")
    )


class FlakyBuild(RankingsBuild):
    """A build that fails the next `failures` writes of the benchmarks model and records which models it computes."""

    namespace = None
    failures = 0
    computed = ()

    def compute(self, model):
        self.computed += (model,)
        df = super().compute(model)
        if model == "benchmarks" and self.failures:
            self.failures -= 1
            return df.withColumn(
                "pos", raise_error("lost the connection").cast("string")
            )
        return df


def test_build_retries_once_and_resumes_after_last_completed_model(spark, warehouse):
    data_dir = sample_dir("sf0.001")
    build = FlakyBuild.catch_up(
        warehouse, [read_table(spark, data_dir, "football_rankings")]
    )
    build.run(stop_after="history")
    build.failures = 1
    build.run(resume=True)
    assert build.computed == (
        "players",
        "history",
        "benchmarks",
        "benchmarks",
        "valuations",
    )
    assert_same_rows(
        warehouse.table("analytics", "valuations").read(),
        run_reference_sql(data_dir, "football_valuations"),
    )

    benchmarks_before = values(build.read("benchmarks"))
    build.failures = 2
    with pytest.raises(Exception, match="lost the connection"):
        build.build("benchmarks")
    assert values(build.read("benchmarks")) == benchmarks_before
    with pytest.raises(ValueError, match="unknown model"):
        build.build("standings")
