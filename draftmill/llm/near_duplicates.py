"""Near-duplicate clustering using MinHash and a multi-index Hamming join.

1. The first scan sketches every text (`minhash`). Documents with identical shingle sets are merged into one node.
2. The join (`hamming`) finds all nodes whose signatures are within a Hamming radius. The radius is chosen so that a
   pair exactly at the similarity threshold is missed once in a million, and more similar pairs far less often.
3. A second scan shingles only the candidate nodes, and each edge is verified against the full shingle sets. Nodes
   in oversized buckets are also linked exactly, but without enumerating their pairs (`crowds`).
4. The clusters are the connected components of the resulting graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    broadcast,
    coalesce,
    col,
    explode,
    isnull,
    monotonically_increasing_id,
    struct,
)

from draftmill.llm.components import find_connected_components
from draftmill.llm.crowds import crowd_links
from draftmill.llm.frames import row_key, get_unused_column_name
from draftmill.llm.hamming import MultiIndex
from draftmill.llm.minhash import SimilarityConfig
from draftmill.operators.joins import lookup_join
from draftmill.sources.scratch import materialize, stores_result

SIGNATURE_SYMBOLS = 128
MISS_RATE = 1e-6

# Broadcast up to this many candidate keys (24 bytes each). Above this limit, the join shuffles the texts instead.
MAX_BROADCAST_KEYS = 500_000


def cluster_near_duplicates(
    docs: DataFrame,
    resemblance: SimilarityConfig = SimilarityConfig(),
    index: MultiIndex | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's id, `n_shingles`, `component_id` (the smallest id in its cluster) and `kept`.

    `kept` flags the document with that id. `index` overrides the default signature length and radius.

    A text without words (null, empty or blank) has no shingles and forms a singleton cluster. Texts are shingled
    in full. Null ids sort last, and ties between ids are broken by a hash of the text. Rows with the same id and
    text get the same result. Other columns are ignored, and empty input returns no rows.
    """
    clusters = _assign_clusters(
        _select_dedup_columns(docs, id_col, text_col), resemblance, index, seed
    )
    return clusters.select(
        col("id").alias(id_col), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    resemblance: SimilarityConfig = SimilarityConfig(),
    index: MultiIndex | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows `cluster_near_duplicates` flags as `kept`, with all columns, deduplicated by id and text."""
    join_key = get_unused_column_name(docs, "_link")
    canonical_keys = (
        _assign_clusters(
            _select_dedup_columns(docs, id_col, text_col), resemblance, index, seed
        )
        .filter("kept")
        .select("row_key")
        .toDF(join_key)
    )
    return (
        docs.withColumn(join_key, row_key(id_col, text_col))
        .dropDuplicates([join_key])
        .join(canonical_keys, join_key, "left_semi")
        .drop(join_key)
    )


def _select_dedup_columns(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(row_key(id_col, text_col), id_col, text_col).toDF(
        "row_key", "id", "text"
    )


@stores_result
def _assign_clusters(
    docs: DataFrame, resemblance: SimilarityConfig, index: MultiIndex | None, seed: int
) -> DataFrame:
    index = index or MultiIndex(
        SIGNATURE_SYMBOLS, resemblance.radius(SIGNATURE_SYMBOLS, MISS_RATE)
    )
    doc_sort_key = struct(isnull("id").alias("nameless"), "id", "row_key").alias(
        "document"
    )
    sketch = resemblance.sketch("text", index.symbols, seed).alias("sketch")
    sketches = materialize(
        docs.select(doc_sort_key, sketch).select("document", "sketch.*")
    )
    nodes = sketches.filter("size > 0").groupBy("digest")
    nodes = nodes.agg(
        F.min("document").alias("first"), any_value("signature").alias("signature")
    )
    nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))

    assignments = nodes.join(
        find_connected_components(
            _find_duplicate_edges(docs, nodes, resemblance, index)
        ),
        "node",
        "left",
    )
    assignments = assignments.select(
        "digest", "first", coalesce("component", "node").alias("component")
    )
    canonical_by_digest = lookup_join(
        assignments,
        assignments.groupBy("component").agg(F.min("first").alias("keeper")),
        ["component"],
    )
    canonical_doc = coalesce("keeper", "document")
    return lookup_join(sketches, canonical_by_digest, ["digest"]).select(
        "document.row_key",
        "document.id",
        col("size").alias("n_shingles"),
        canonical_doc.id.alias("component_id"),
        (canonical_doc.row_key == col("document.row_key")).alias("kept"),
    )


@stores_result
def _find_duplicate_edges(
    docs: DataFrame, nodes: DataFrame, resemblance: SimilarityConfig, index: MultiIndex
) -> DataFrame:
    matches = index.join(nodes)
    candidate_nodes = matches.pairs.select(
        explode(array("a", "b")).alias("node")
    ).union(matches.crowded)
    candidate_nodes = materialize(
        nodes.join(candidate_nodes, "node", "left_semi").select("first.row_key", "node")
    )
    if candidate_nodes.count() <= MAX_BROADCAST_KEYS:
        candidate_nodes = broadcast(candidate_nodes)
    texts = (
        docs.join(candidate_nodes, "row_key")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    shingle_sets = materialize(
        texts.select("node", resemblance.shingles("text").alias("shingles"))
    )

    candidate_pairs = matches.pairs.join(shingle_sets.toDF("a", "first"), "a").join(
        shingle_sets.toDF("b", "second"), "b"
    )
    verified_edges = candidate_pairs.filter(
        resemblance.holds(col("first"), col("second"))
    ).select("a", "b")
    if matches.crowded.isEmpty():
        return verified_edges
    return verified_edges.union(
        crowd_links(
            materialize(shingle_sets.join(matches.crowded, "node", "left_semi")),
            resemblance,
        )
    )
