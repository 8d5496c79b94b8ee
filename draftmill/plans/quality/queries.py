"""Data quality queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from draftmill.plans.basketball import queries as basketball
from draftmill.plans.feeds.pages import extract_tables, parse_page_feeds
from draftmill.plans.football import queries as football
from draftmill.plans.quality import deliveries, staged
from draftmill.plans.quality.feeds import run_feed_tests
from draftmill.sources.registry import Registry, read_registry
from draftmill.sources.scratch import materialize
from draftmill.sources.tables import read_table


def _landed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Registry]:
    return read_table(spark, data_dir, "lake_files"), read_registry(spark, data_dir)


def feed_contract_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every scraped feed has rows, matches the registered columns and respects width limits."""
    registry = read_registry(spark, data_dir)
    tables = materialize(extract_tables(read_table(spark, data_dir, "feed_pages")))
    return run_feed_tests(tables, parse_page_feeds(tables, registry).values(), registry)


def check_feed_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each registered feed landed with at least one row on every load date."""
    return deliveries.validate_non_empty(*_landed(spark, data_dir))


def check_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each landed file's columns with those registered for its feed."""
    return deliveries.detect_schema_drift(*_landed(spark, data_dir))


def check_field_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the longest value of each delivered field fits its declared width."""
    return deliveries.validate_field_widths(*_landed(spark, data_dir))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivery's column types and compare them with the registered types."""
    return deliveries.infer_column_types(*_landed(spark, data_dir))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate player keys per staged load, distinguishing duplicated rows from distinct source rows."""
    return staged.find_duplicate_players(
        {name: read_table(spark, data_dir, name) for name in staged.PLAYER_KEYS}
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per staged load in the columns that the models require."""
    return staged.count_required_nulls(
        {name: read_table(spark, data_dir, name) for name in staged.REQUIRED_COLUMNS}
    )


def check_staged_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each staged load's string values would fit database columns of the registered widths."""
    tables = {
        name: read_table(spark, data_dir, name) for name in staged.REGISTERED_TABLES
    }
    return staged.overlong_values(tables, read_registry(spark, data_dir))


def position_list_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find basketball players whose position lists conflict with each other or with the overall list."""
    return staged.find_list_conflicts(
        read_table(spark, data_dir, "basketball_projections")
    )


def traded_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each traded player's season total with their per-team rows."""
    return staged.reconcile_traded_totals(read_table(spark, data_dir, "season_sheets"))


def basketball_model_tests(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the basketball models and run their uniqueness and not-null tests."""
    return staged.run_model_tests(
        basketball.latest_build(spark, data_dir, root).run(resume=True)
    )


def football_model_tests(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the football models and run their uniqueness and not-null tests."""
    return staged.run_model_tests(
        football.prepare_latest_build(spark, data_dir, root).run(resume=True)
    )
