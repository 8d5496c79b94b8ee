"""Streaming monitors for scraper health and data delivery.

Each micro-batch appends its own counts, and a report aggregates those few rows. All writes are append-only.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    isnull,
    lit,
    size,
    when,
)

from draftmill.functions.dates import hour_start, run_day, seconds_between
from draftmill.operators.runs import collect_distinct_values
from draftmill.sources.html_tables import parse_page_tables
from draftmill.sources.warehouse import REPORTS, Warehouse
from draftmill.streaming.batches import (
    STATE_NAMESPACE,
    BatchLog,
    process_available_batches,
)

LATENESS_THRESHOLD_SECONDS = 3600


def follow_page_health(pages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Incrementally count pages, failed fetches, table rows and header layouts per run and feed."""
    dedup_log = BatchLog(warehouse, STATE_NAMESPACE, "page_summaries")
    counts_log = BatchLog(warehouse, REPORTS, "page_counts")
    group_keys = ["run_at", "endpoint"]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        layout = when(size("rows") > 0, col("column_names"))
        summaries = parse_page_tables(batch).select(
            "page_id",
            *group_keys,
            "arrived_at",
            size("rows").alias("table_rows"),
            layout.alias("layout"),
        )
        new_pages = dedup_log.append_unseen(
            summaries.distinct(),
            ["page_id"],
            collect_distinct_values(batch, run_day()),
            batch_id,
        )
        layout_counts = new_pages.groupBy(*group_keys, "layout").agg(
            count("*").alias("pages"),
            F.sum("table_rows").alias("table_rows"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        counts_log.append(layout_counts, batch_id)

    process_available_batches(
        pages.drop("url"), warehouse, "page_health", process_batch
    )
    return (
        counts_log.read()
        .groupBy(*group_keys)
        .agg(
            F.sum("pages").alias("pages"),
            F.sum(when(isnull("layout"), col("pages")).otherwise(0)).alias(
                "empty_pages"
            ),
            F.sum("table_rows").alias("table_rows"),
            count_distinct("layout").alias("layouts"),
            F.max("last_arrived_at").alias("last_arrived_at"),
        )
    )


def follow_deliveries(rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Incrementally count received, distinct and late rows per feed and arrival hour."""
    dedup_log = BatchLog(warehouse, STATE_NAMESPACE, "delivered_rows")
    counts_log = BatchLog(warehouse, REPORTS, "delivery_counts")
    columns = ["row_id", "endpoint", "run_at", "arrived_at"]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_rows = dedup_log.append_unseen(
            batch.distinct(),
            ["row_id"],
            collect_distinct_values(batch, run_day()),
            batch_id,
        )
        flagged_rows = batch.withColumn("is_new", lit(False)).union(
            new_rows.select(*columns, lit(True))
        )
        is_new = col("is_new")
        delay = seconds_between(col("run_at"), col("arrived_at"))
        hourly_counts = flagged_rows.groupBy(
            hour_start(col("arrived_at")).alias("window_start"), "endpoint", "run_at"
        ).agg(
            count_if(~is_new).alias("rows_received"),
            count_if(is_new).alias("distinct_rows"),
            count_if(is_new & (delay > LATENESS_THRESHOLD_SECONDS)).alias("late_rows"),
            F.max(delay).alias("max_delay"),
        )
        counts_log.append(hourly_counts, batch_id)

    process_available_batches(
        rows.select(*columns), warehouse, "delivery_monitor", process_batch
    )
    return (
        counts_log.read()
        .groupBy("window_start", "endpoint")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("rows_received", "distinct_rows", "late_rows")
            ),
            floor(F.max("max_delay")).cast("bigint").alias("max_delay_seconds"),
            F.min("run_at").alias("oldest_run_at"),
        )
    )
