import random
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from draftmill.catalog import QUERIES
from draftmill.schemas import TABLE_SCHEMAS
from draftmill.session import build_session
from draftmill.sources.registry import Registry, read_registry
from draftmill.sources.warehouse import Warehouse
from tests.support import sample_dir

NON_NULL_COLUMNS = {"run_at", "arrived_at", "endpoint", "url", "league_id", "season"}
TABLES_WITHOUT_DUPLICATES = {"lake_files", "league_documents", "page_league_documents"}
SKEWED_VALUES = {
    "team": "FA",
    "league_id": 1,
    "player_team_id": "FA",
    "mins": 0.0,
    "ppr_projs": 50.0,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Test jobs are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            # The sample data spans a DST transition in this time zone, which must not affect any result.
            "spark.sql.session.timeZone": "America/New_York",
            # Fail any join that the optimizer reduces to a Cartesian product.
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure) -> None:
    """Disable shuffle partition coalescing so that small inputs are distributed like a large table."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def registry(spark) -> Registry:
    return read_registry(spark, sample_dir())


@pytest.fixture(scope="module")
def results(request, spark, data_dir) -> Iterator[dict[str, Future]]:
    """Run the queries named by the module's selected tests against `data_dir` and yield their futures.

    Query planning dominates the runtime on tables this small, so the queries run concurrently.
    """
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(lambda query: query(spark, data_dir).toArrow(), QUERIES[name])
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a directory of sample tables with injected nulls, duplicate rows, duplicate keys and skew."""
    output_dir = tmp_path_factory.mktemp("odd")
    rng = random.Random(7)
    for name in TABLE_SCHEMAS:
        table = pq.read_table(f"{sample_dir()}/{name}.parquet")
        rows = table.to_pylist()
        if name != "field_registry":
            rows = _inject_dirty_data(
                rows,
                table.column_names,
                rng,
                with_copies=name not in TABLES_WITHOUT_DUPLICATES,
            )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _inject_dirty_data(
    rows: list[dict], columns: list[str], rng: random.Random, with_copies: bool
) -> list[dict]:
    id_column, *value_columns = columns
    rows = rows + [
        {**row, id_column: -index}
        for index, row in enumerate(rows)
        if rng.random() < 0.03
    ]
    rows = list({row[id_column]: row for row in rows}.values())
    for row in rows:
        for column in value_columns:
            if column in SKEWED_VALUES and rng.random() < 0.2:
                row[column] = SKEWED_VALUES[column]
            elif column not in NON_NULL_COLUMNS and rng.random() < 0.02:
                row[column] = None
    return rows + [row for row in rows if with_copies and rng.random() < 0.03]


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory of empty input tables and the unchanged sample field registry."""
    output_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        table = pq.read_table(f"{sample_dir()}/{name}.parquet")
        pq.write_table(
            table if name == "field_registry" else table.slice(0, 0),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
