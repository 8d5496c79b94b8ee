"""Read the input tables, each stored as a Parquet file or directory under one data directory."""

from pyspark.sql import DataFrame, SparkSession

from draftmill.schemas import TABLE_SCHEMAS

# Repartition keys for the tables in which each row holds a whole file to parse.
_REPARTITION_KEYS = {"lake_files": "file_id", "league_documents": "doc_id"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with its declared schema."""
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return (
        ensure_min_partitions(df, _REPARTITION_KEYS[name])
        if name in _REPARTITION_KEYS
        else df
    )


def ensure_min_partitions(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan across all cores if it has too few splits. Large tables are returned unchanged.

    Text compresses so well that one small split can take minutes to parse. Range partitioning by ID keeps
    the files of a delivery together, so later writes partitioned by feed or day avoid many small files.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartitionByRange(parallelism, key)
        if df.rdd.getNumPartitions() < parallelism / 2
        else df
    )
