"""Corpus tables, each stored as a Parquet file or directory under a single data directory."""

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with all its columns.

    The queries require `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic),
    `benchmark` (item_id, text) and `embeddings` (vec_id, embedding).
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
