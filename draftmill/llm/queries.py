"""Queries that run the corpus operators on the stored tables with production settings. Each takes `(spark, data_dir)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from draftmill.llm.decontamination import with_contamination
from draftmill.llm.language import train_language_model, with_language
from draftmill.llm.line_dedup import drop_common_lines
from draftmill.llm.minhash import SimilarityConfig
from draftmill.llm.mixing import MixPlan, plan_mix
from draftmill.llm.near_duplicates import cluster_near_duplicates
from draftmill.llm.nearest import nearest_neighbours
from draftmill.llm.quality import train_quality_model, with_quality
from draftmill.llm.sharding import assign_shards, rendezvous_shard
from draftmill.llm.tables import read_corpus_table
from draftmill.llm.toxicity import train_toxicity_model, with_toxicity
from draftmill.operators.ordering import with_row_number

SHARD_WEIGHTS = (1.0,) * 24
SOURCE_WEIGHT_CYCLE = (5.0, 2.0, 1.0)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.7


def rendezvous_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard (out of 24), its slot in that shard, and its shard if one more were added.

    `size` is the text's length in bytes plus 8 for the id, and `text_crc32` is the text's checksum. Null text is
    treated as empty. `law` names what determines the shard assignment: the key alone.
    """
    content = coalesce("text", lit("")).cast("binary")
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("long") + 8).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = rendezvous_shard(col("doc_id"), (*SHARD_WEIGHTS, 1.0))
    return assign_shards(records, SHARD_WEIGHTS).withColumn(
        "grown_shard", shard_after_resize
    )


def production_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the total word count in at most two epochs, cycling weights 5, 2, 1 by source name."""
    sources = with_row_number(
        docs.select("source").distinct(),
        [],
        [asc_nulls_last("source")],
        "turn",
        start=0,
    )
    weight = lit(list(SOURCE_WEIGHT_CYCLE))[col("turn") % len(SOURCE_WEIGHT_CYCLE)]
    return plan_mix(docs, sources.select("source", weight), BUDGET_SHARE, MAX_EPOCHS)


def fair_queue_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's size and target, and how many words it contributes to the mix."""
    usage = production_mix(read_corpus_table(spark, data_dir, "documents")).usage()
    return usage.select(
        col("id").alias("doc_id"), "size", "source_size", "target", "taken"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, linking pairs with three-word shingle similarity >= 0.85."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), SimilarityConfig(3, 0.85)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each embedding whose id is divisible by 100, excluding itself."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 100 == 0), k=10
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. Held-out documents are excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(~_is_holdout()))
    return with_language(docs, model).select(
        "doc_id", _is_holdout().alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return with_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic. Labels of held-out documents are not used."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_toxicity_model(docs, _load_training_examples(docs, data_dir, "toxic"))
    return _select_predictions(with_toxicity(docs, model, "score"), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality. Labels of held-out documents are not used."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_quality_model(
        docs, _load_training_examples(docs, data_dir, "quality")
    )
    return _select_predictions(with_quality(docs, model, "score"), QUALITY_THRESHOLD)


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in three or more documents, and return line counts and a digest of each remaining text."""
    docs = drop_common_lines(
        read_corpus_table(spark, data_dir, "documents"), min_documents=3, min_length=20
    )
    digest = sha2(coalesce("text", lit("")), 256)
    return docs.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def _is_holdout() -> Column:
    """Flag a deterministic 25% of the documents as the holdout set for model evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def _load_training_examples(
    docs: DataFrame, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )
    return (
        docs.select("doc_id", "text")
        .join(labels, "doc_id")
        .filter(~_is_holdout())
        .select("text", "label")
    )


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted.alias("predicted")
    )
