"""CSV export of tables for downstream tools."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from draftmill.functions.dates import in_runs
from draftmill.operators.ordering import with_row_number
from draftmill.operators.runs import list_runs
from draftmill.sources.csv_files import csv_writer, read_written_csv


def export_runs(df: DataFrame, order: Sequence[str], output_dir: str) -> DataFrame:
    """Write `df` to `output_dir` as CSV partitioned by run, then read back and return the exported rows.

    `row_idx` numbers each run's rows from 0 in the given order. Partitions for the runs in `df` are overwritten;
    other partitions are neither changed nor returned. As in most CSV tools, empty strings are read back as null.
    """
    indexed = with_row_number(df, ["run_at"], order, "row_idx", start=0)
    indexed = indexed.select("run_at", "row_idx", *df.drop("run_at").columns)
    writer = csv_writer(indexed.sortWithinPartitions("run_at", "row_idx")).partitionBy(
        "run_at"
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(
        output_dir
    )
    exported = read_written_csv(
        df.sparkSession, [output_dir], indexed.schema, empty_as_null=True
    )
    return exported.filter(in_runs(list_runs(df))).select(indexed.columns)
