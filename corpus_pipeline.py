"""Five-stage pipeline that turns raw documents into training shards. Part of `draftmill.llm`.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. Its output is
materialized as Parquet and read back by the next stage, so losing an executor recomputes at most one stage's tasks.

Every stage processes texts without truncation, preserves extra columns and returns empty output for empty input.
All columns are nullable.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from draftmill.llm.decontamination import drop_contaminated
from draftmill.llm.language import filter_by_language, train_language_model
from draftmill.llm.minhash import SimilarityConfig
from draftmill.llm.near_duplicates import drop_near_duplicates
from draftmill.llm.queries import SHARD_WEIGHTS, production_mix
from draftmill.llm.sharding import assign_shards, write_shards
from draftmill.llm.tables import read_corpus_table
from draftmill.session import build_session
from draftmill.sources.scratch import release, stores_result


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters (including null and empty texts) or whose language is ambiguous.

    The model is trained on documents with a language label. If there are none, only the letter check applies.
    A tie between two languages is ambiguous. Duplicate rows are kept or dropped together.
    """
    return filter_by_language(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster of exact or near duplicates, including duplicate rows.

    Null ids sort last, and ties are broken by text hash. Texts without words are never treated as duplicates.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item.

    Null and empty texts are kept, and an empty benchmark drops nothing. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window=10
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights, including each document zero, one or two times.

    Null is treated as a separate source, texts without words are dropped, and duplicate rows count as one document.
    Ties are broken by a seeded hash.
    """
    return production_mix(docs).rows(with_order=False)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard` and `slot` columns, replacing any existing columns with those names.

    Rows with equal or null ids, such as an upsampled document, get consecutive slots in the same shard.
    """
    return assign_shards(docs, SHARD_WEIGHTS)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`. Extra columns are preserved, and empty input returns no rows."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = stores_result(stage)(spark, docs, sf_dir)
        release(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument("data", help="folder of the tables documents and benchmark")
    parser.add_argument("out", help="new folder for the shards")
    arguments = parser.parse_args()
    write_shards(run(build_session(), arguments.data), arguments.out)
