"""The first task of the daily load: extract every feed and land it in the lake."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, nullif

from draftmill.concurrency import run_concurrently
from draftmill.functions.dates import run_day
from draftmill.functions.literals import create_local_dataframe
from draftmill.operators.joins import broadcast_if_small, lookup_join
from draftmill.operators.runs import collect_distinct_values
from draftmill.operators.selection import union_by_name
from draftmill.plans.feeds.pages import extract_tables, parse_page_feeds
from draftmill.schemas import Field, get_column_names
from draftmill.sources.lake import Lake, LakeObject
from draftmill.sources.league_documents import (
    build_league_feed,
    parse_documents,
    get_invalid_documents,
)
from draftmill.sources.registry import Registry
from draftmill.sources.scratch import materialize, release
from draftmill.sources.warehouse import LOAD_DATE, REPORTS, Warehouse


def land_feeds(
    pages: DataFrame,
    documents: DataFrame,
    registry: Registry,
    lake: Lake,
    warehouse: Warehouse,
) -> list[LakeObject]:
    """Extract the pages and documents, and land the latest run per day for each registered feed.

    Pages and documents that produce no rows are recorded by day in the warehouse tables `reports.pages_without_rows`
    and `reports.unusable_documents`. Days not present in the input are left unchanged.
    """
    materialized = page_tables, parsed_documents = run_concurrently(
        lake.spark,
        [
            lambda: materialize(extract_tables(pages)),
            partial(materialize, parse_documents(documents)),
        ],
    )
    page_feeds = parse_page_feeds(page_tables, registry)

    def report_pages_without_rows() -> None:
        used_page_ids = union_by_name(
            df.select("page_id") for df in page_feeds.values()
        ).distinct()
        unused_pages = page_tables.drop("column_names", "rows").join(
            used_page_ids, "page_id", "left_anti"
        )
        report_by_day(warehouse, "pages_without_rows", unused_pages, page_tables)

    tasks = [
        partial(
            land_latest,
            {**page_feeds, ("league",): build_league_feed(parsed_documents)},
            registry,
            lake,
        ),
        partial(
            report_by_day,
            warehouse,
            "unusable_documents",
            get_invalid_documents(parsed_documents),
            parsed_documents,
        ),
        report_pages_without_rows,
    ]
    landed_objects, *_ = run_concurrently(lake.spark, tasks)
    release(*materialized)
    return landed_objects


def land_latest(
    feeds: Mapping[tuple[str, ...], DataFrame], registry: Registry, lake: Lake
) -> list[LakeObject]:
    """Land each endpoint's latest run per day using its registered schema."""
    endpoint_runs = union_by_name(
        df.select("endpoint", "run_at") for df in feeds.values()
    )
    runs_by_day = endpoint_runs.groupBy("endpoint", run_day().alias(LOAD_DATE))
    latest_runs = broadcast_if_small(runs_by_day.agg(F.max("run_at").alias("run_at")))
    non_empty_endpoints = collect_distinct_values(latest_runs, "endpoint")

    def land_endpoints(
        df: DataFrame, fields: Sequence[Field], endpoints: list[str]
    ) -> list[LakeObject]:
        endpoint_rows = df.filter(col("endpoint").isin(endpoints))
        latest_rows = lookup_join(
            endpoint_rows, latest_runs, ["endpoint", "run_at"], "left_semi"
        )
        missing_columns = {
            field.column: field.spark_type
            for field in fields
            if field.column not in df.columns
        }
        return lake.land(
            latest_rows.withColumns(
                {c: lit(None).cast(t) for c, t in missing_columns.items()}
            ),
            fields,
        )

    tasks = [
        partial(land_endpoints, df, fields, endpoint_group)
        for endpoints, df in feeds.items()
        for fields, endpoint_group in _group_endpoints_by_schema(
            [name for name in endpoints if name in non_empty_endpoints], registry
        ).items()
    ]
    return [obj for objects in run_concurrently(lake.spark, tasks) for obj in objects]


def report_by_day(
    warehouse: Warehouse, name: str, findings: DataFrame, examined: DataFrame
) -> None:
    """Overwrite the partitions of `reports.<name>` with `findings` for every day present in `examined`."""
    days = collect_distinct_values(examined, run_day().alias(LOAD_DATE))
    warehouse.daily_table(REPORTS, name).replace(
        findings.withColumn(LOAD_DATE, run_day()), days
    )


def _group_endpoints_by_schema(
    endpoints: Sequence[str], registry: Registry
) -> dict[tuple[Field, ...], list[str]]:
    """Group registered endpoints by schema so that each group can be written in one job."""
    endpoints_by_schema = defaultdict(list)
    for endpoint in endpoints:
        if fields := registry.fields(endpoint):
            endpoints_by_schema[fields].append(endpoint)
    return endpoints_by_schema


def describe_objects(
    lake: Lake, objects: Sequence[LakeObject], registry: Registry
) -> DataFrame:
    """Read the landed objects and return their metadata, row counts and distinct player counts."""
    player_dfs = [
        create_local_dataframe(
            lake.spark, [], "endpoint string, load_date date, player string"
        )
    ]
    for fields, endpoint_group in _group_endpoints_by_schema(
        sorted({obj.endpoint for obj in objects}), registry
    ).items():
        player = col(
            "player" if "player" in get_column_names(fields) else "player_name"
        )
        df = lake.read(
            (obj for obj in objects if obj.endpoint in endpoint_group), fields
        )
        player_dfs.append(df.select("endpoint", "load_date", player.alias("player")))
    counts = (
        union_by_name(player_dfs)
        .groupBy("endpoint", "load_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct(nullif("player", lit(""))).alias("player_count"),
        )
    )
    metadata = create_local_dataframe(
        lake.spark,
        [(obj.sport, *obj, obj.path, lake.run_of(obj)) for obj in objects],
        "sport string, endpoint string, load_date date, object_path string, run_at timestamp_ntz",
    )
    return counts.join(metadata, ["endpoint", "load_date"]).select(
        *metadata.columns, "row_count", "player_count"
    )
