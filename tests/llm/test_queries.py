"""Test the corpus queries on the sample tables: output schemas, parity with reference SQL, and held-out accuracy."""

import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from draftmill import plain_sql
from draftmill.llm import queries
from tests.llm.corpus import CORPUS_TABLES
from tests.support import assert_same_rows, read_input_records

EXPECTED_SCHEMAS = {
    "rendezvous_shards": "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int",
    "fair_queue_mix": "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    "near_duplicates": "doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean",
    "nearest_embeddings": "query_id:bigint,rank:int,vec_id:bigint,score:double",
    "language_predictions": "doc_id:bigint,held_out:boolean,lang_pred:string,score:double,ambiguous:boolean",
    "benchmark_overlap": "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,"
    "contaminated:boolean",
    "toxicity_scores": "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    "quality_scores": "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    "common_lines": "doc_id:bigint,n_lines:bigint,n_dropped:bigint,kept_sha256:string",
}


def run_all_queries(spark, data_dir: str) -> dict[str, pa.Table]:
    with ThreadPoolExecutor(5) as pool:
        return dict(
            zip(
                EXPECTED_SCHEMAS,
                pool.map(
                    lambda name: getattr(queries, name)(spark, data_dir).toArrow(),
                    EXPECTED_SCHEMAS,
                ),
            )
        )


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def tables(spark, corpus_dir):
    return run_all_queries(spark, corpus_dir)


@pytest.fixture(scope="module")
def docs(corpus_dir):
    return {row["doc_id"]: row for row in read_input_records(corpus_dir, "documents")}


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_output_has_expected_schema_and_keys(tables, docs, query):
    table = tables[query]
    assert (
        from_arrow_schema(table.schema).simpleString()
        == f"struct<{EXPECTED_SCHEMAS[query]}>"
    )
    assert not any(column.null_count for column in table.columns)
    assert "doc_id" not in table.column_names or sorted(
        table["doc_id"].to_pylist()
    ) == sorted(docs)


def test_empty_input_returns_no_rows(spark, empty_corpus_dir):
    assert not any(
        table.num_rows for table in run_all_queries(spark, empty_corpus_dir).values()
    )


def test_handles_nulls_in_all_non_id_columns(spark, corpus_dir, tmp_path):
    for name in CORPUS_TABLES:
        schema = pq.read_schema(f"{corpus_dir}/{name}.parquet")
        id_only_table = pa.Table.from_pylist(
            [{schema.names[0]: key} for key in range(3)], schema
        )
        pq.write_table(id_only_table, tmp_path / f"{name}.parquet")
    for name, table in run_all_queries(spark, str(tmp_path)).items():
        assert table.drop_null().num_rows == (0 if name == "nearest_embeddings" else 3)


@pytest.mark.parametrize(
    "query", ["near_duplicates", "benchmark_overlap", "common_lines"]
)
def test_query_matches_reference_sql(tables, corpus_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.register(table, pq.read_table(f"{corpus_dir}/{table}.parquet"))
        assert_same_rows(
            tables[query],
            connection.sql(plain_sql.build_statement(query)).to_arrow_table(),
        )


def test_shards_contain_every_record_exactly_once(tables, docs):
    rows = tables["rendezvous_shards"].to_pylist()
    shard_sizes = Counter(row["shard"] for row in rows)
    expected_slots = {
        (shard, slot) for shard in range(24) for slot in range(shard_sizes[shard])
    }
    assert {(row["shard"], row["slot"]) for row in rows} == expected_slots
    for row in rows:
        content = (docs[row["doc_id"]]["text"] or "").encode()
        assert (row["size"], row["text_crc32"]) == (
            len(content) + 8,
            zlib.crc32(content),
        )
        assert row["grown_shard"] in (row["shard"], 24)


def test_mix_meets_independently_computed_targets(tables, docs):
    rows = tables["fair_queue_mix"].to_pylist()
    sizes = Counter()
    for doc in docs.values():
        sizes[doc["source"]] += len((doc["text"] or "").encode().split())
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)),
            [5, 2, 1] * len(sizes),
        )
    )
    targets = {}
    while True:
        unit_share = (1.5 * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        if not (
            exhausted := [
                source
                for source, weight in weights.items()
                if weight * unit_share > 2 * sizes[source]
            ]
        ):
            break
        targets |= {source: 2 * sizes[source] for source in exhausted}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in exhausted
        }
    for source, target in (
        targets | {source: weight * unit_share for source, weight in weights.items()}
    ).items():
        source_rows = [row for row in rows if docs[row["doc_id"]]["source"] == source]
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert all(
            row["taken"] in (0, row["size"], 2 * row["size"]) for row in source_rows
        )
        assert abs(sum(row["taken"] for row in source_rows) - target) < max(
            row["size"] for row in source_rows
        )


def test_nearest_neighbour_recall_is_at_least_90_percent(tables, corpus_dir):
    embeddings = read_input_records(corpus_dir, "embeddings")
    points = {
        row["vec_id"]: np.array(row["embedding"])
        for row in embeddings
        if row["embedding"]
    }
    expected = {
        (query_id, vec_id)
        for query_id in points
        if query_id % 100 == 0
        for vec_id in sorted(
            points, key=lambda vec_id: np.linalg.norm(points[vec_id] - points[query_id])
        )[1:11]
    }
    actual = {
        (row["query_id"], row["vec_id"])
        for row in tables["nearest_embeddings"].to_pylist()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_predicts_languages_of_held_out_documents(tables, docs):
    rows = [
        {**docs[row["doc_id"]], **row}
        for row in tables["language_predictions"].to_pylist()
    ]
    assert all(row["held_out"] == is_held_out(row["doc_id"]) for row in rows)
    assert all(row["lang_pred"] == "und" for row in rows if row["text"] is None)
    eval_rows = [row for row in rows if row["held_out"] and row["text"] and row["lang"]]
    assert np.mean([row["lang_pred"] == row["lang"] for row in eval_rows]) > 0.98


@pytest.mark.parametrize(
    "query, label", [("toxicity_scores", "toxic"), ("quality_scores", "quality")]
)
def test_predicts_held_out_labels_without_leakage(
    spark, tables, corpus_dir, tmp_path, query, label
):
    labels = read_input_records(corpus_dir, "labels")
    predictions = {
        row["doc_id"]: row["predicted"]
        for row in tables[query].to_pylist()
        if row["held_out"]
    }
    for value in (0, 1):
        eval_ids = [
            row["doc_id"]
            for row in labels
            if row["doc_id"] in predictions and row[label] == value
        ]
        assert np.mean([predictions[doc_id] == value for doc_id in eval_ids]) >= 0.65

    flipped_labels = [
        row | {label: int(not row[label])} if row["doc_id"] in predictions else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    texts_only = pq.read_table(
        f"{corpus_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(texts_only, tmp_path / "documents.parquet")
    assert_same_rows(getattr(queries, query)(spark, str(tmp_path)), tables[query])
