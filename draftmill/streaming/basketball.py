"""Streaming jobs that update the basketball tables from landed files and staged rows."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, greatest, isnull, lit

from draftmill.concurrency import run_concurrently
from draftmill.functions.dates import run_day
from draftmill.operators.binding import (
    parse_typed_columns,
    with_column_positions,
    with_cell_texts,
)
from draftmill.operators.runs import collect_distinct_values
from draftmill.operators.selection import first_per_key
from draftmill.operators.snapshots import DATE_COLUMN
from draftmill.plans.basketball import models
from draftmill.plans.basketball.jobs import NAMESPACE
from draftmill.schemas import BASKETBALL_LISTS, PROJECTION_FIELDS, get_column_names
from draftmill.sources.csv_text import data_records, with_header
from draftmill.sources.lake import Lake
from draftmill.sources.warehouse import REPORTS, PartitionedTable, Warehouse
from draftmill.streaming.batches import (
    STATE_NAMESPACE,
    BatchLog,
    cached,
    process_available_batches,
    get_batch_source_files,
)


def follow_lake_history(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert one row per list, player and day from a stream with the schema of the landed files table.

    Deduplication keeps the first record of the day's latest run. Records without a player are written to
    `reports.records_without_player`.
    """
    process_available_batches(
        files,
        warehouse,
        "basketball_projection_history",
        partial(_upsert_history, warehouse),
    )
    return _read_history(warehouse)


def follow_lake(
    lake: Lake, warehouse: Warehouse, max_files_per_batch: int = 10_000
) -> DataFrame:
    """Like `follow_lake_history`, but streams new files from a lake. A day's last modified file takes precedence.

    Files that were moved or deleted before they could be read are listed in `reports.vanished_files`.
    """
    checkpoint_name = "basketball_lake_history"
    missing_files_log = BatchLog(warehouse, REPORTS, "vanished_files")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            missing_files_log.append(
                lake.vanished(
                    batch_df,
                    get_batch_source_files(warehouse, checkpoint_name, batch_id),
                ),
                batch_id,
            )
            _upsert_history(warehouse, lake.arrivals(batch_df), batch_id)

    process_available_batches(
        lake.watch(max_files_per_batch), warehouse, checkpoint_name, process_batch
    )
    return _read_history(warehouse)


def _history(warehouse: Warehouse) -> PartitionedTable:
    return warehouse.partitioned_table(NAMESPACE, "projection_history", DATE_COLUMN)


def _read_history(warehouse: Warehouse) -> DataFrame:
    return (
        _history(warehouse)
        .read()
        .select(
            "endpoint",
            "player",
            DATE_COLUMN,
            "run_at",
            *get_column_names(PROJECTION_FIELDS[1:]),
        )
    )


def _upsert_history(warehouse: Warehouse, files: DataFrame, batch_id: int) -> None:
    recency_columns = [
        name for name in ("run_at", "modified_at") if name in files.columns
    ]
    sort_order = [*map(desc, recency_columns), "file_id", "row_idx"]
    deduplicate = partial(
        first_per_key, keys=[DATE_COLUMN, "endpoint", "player"], order=sort_order
    )
    with_header_df = with_header(files.filter(col("endpoint").isin(*BASKETBALL_LISTS)))
    records_df = with_cell_texts(
        data_records(
            with_column_positions(
                with_header_df, [field.name for field in PROJECTION_FIELDS]
            )
        )
    )
    rejected_log = BatchLog(warehouse, REPORTS, "records_without_player")
    with cached(
        parse_typed_columns(
            records_df,
            PROJECTION_FIELDS,
            ["endpoint", *recency_columns, "file_id", "row_idx"],
        )
    ) as typed_df:
        valid_df = typed_df.dropna(subset="player").withColumn(DATE_COLUMN, run_day())
        write_tasks = [
            partial(
                _history(warehouse).merge,
                valid_df,
                collect_distinct_values(valid_df, DATE_COLUMN),
                deduplicate,
            ),
            partial(rejected_log.append, typed_df.filter(isnull("player")), batch_id),
        ]
        run_concurrently(warehouse.spark, write_tasks)


def follow_scores(
    projections: DataFrame, stats: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Join projections to stats and score each match once, in the micro-batch where its later row arrives."""
    input_log = BatchLog(warehouse, STATE_NAMESPACE, "basketball_rows")
    scores_log = BatchLog(warehouse, NAMESPACE, "live_scores")
    projection_columns = ["run_at", *get_column_names(PROJECTION_FIELDS)]
    stats_columns = list(models.ATTEMPT_COLUMNS)

    def select_side(df: DataFrame, side: str, columns: list[str]) -> DataFrame:
        prefixed_columns = [
            f"row_id AS {side}_row_id",
            f"arrived_at AS {side}_arrived_at",
        ]
        return df.filter(col("side") == side).selectExpr(*prefixed_columns, *columns)

    def join_and_score(projections_df: DataFrame, stats_df: DataFrame) -> DataFrame:
        matched_df = models.match_and_score(
            select_side(projections_df, "projection", projection_columns),
            select_side(stats_df, "stats", stats_columns),
        )
        ready_at = greatest("projection_arrived_at", "stats_arrived_at").alias(
            "ready_at"
        )
        return matched_df.select(
            "projection_row_id",
            "stats_row_id",
            "run_at",
            "player",
            "team",
            models.SCORE_COLUMN,
            ready_at,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_dates = collect_distinct_values(batch_df, run_day())
        new_df = input_log.append_unseen(
            batch_df.distinct(), ["side", "row_id"], run_dates, batch_id
        )
        existing_df = input_log.before(batch_id, run_dates)
        scores_log.append(
            join_and_score(new_df, existing_df.union(new_df)).union(
                join_and_score(existing_df, new_df)
            ),
            batch_id,
        )

    def tag_side(df: DataFrame, side: str, columns: list[str]) -> DataFrame:
        return df.select(lit(side).alias("side"), "row_id", "arrived_at", *columns)

    combined_df = tag_side(
        models.filter_overall_list(projections), "projection", projection_columns
    ).unionByName(
        tag_side(stats.dropna(subset="player"), "stats", stats_columns),
        allowMissingColumns=True,
    )
    process_available_batches(
        combined_df, warehouse, "basketball_live_scores", process_batch
    )
    return scores_log.read()
