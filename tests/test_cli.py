import pytest

from draftmill.catalog import QUERIES
from draftmill.cli import main
from draftmill.plans.basketball.jobs import BasketballBuild
from tests.support import assert_same_rows, run_reference_sql, sample_dir


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("draftmill.cli.build_session", lambda: spark)


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


def test_query_writes_warehouse_table_and_output(spark, warehouse, tmp_path):
    data_dir = sample_dir("sf0.001")
    main(
        [
            "query",
            "football_teams",
            "--data",
            data_dir,
            "--root",
            warehouse.root.uri,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        warehouse.table("football", "teams").read(),
    )
    with pytest.raises(SystemExit, match="takes no root"):
        main(
            ["query", "roster_moves", "--data", data_dir, "--root", warehouse.root.uri]
        )


def test_daily_run_is_published_and_single_model_can_be_rebuilt(spark, warehouse):
    data_dir = sample_dir("sf0.001")
    expected = run_reference_sql(data_dir, "football_valuations")
    main(
        [
            "daily",
            "football",
            "--data",
            data_dir,
            "--root",
            warehouse.root.uri,
            "--publish",
        ]
    )
    assert_same_rows(spark.table("football.valuations"), expected)
    valuations = warehouse.table("football", "valuations").replace(spark.range(1))
    main(["build", "football", "valuations", "--root", warehouse.root.uri])
    assert_same_rows(valuations.read(), expected)
