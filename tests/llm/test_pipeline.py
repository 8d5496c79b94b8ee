import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from draftmill.llm.tables import read_corpus_table
from draftmill.sources.scratch import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    SYLLABLES,
    assert_conflicting_columns_preserved,
    replace_random_words,
    generate_words,
)
from tests.support import values

CLEAN_DOC_IDS = set(range(120))


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory) -> str:
    """Write a corpus of clean documents plus a few for each stage to filter out, and return its directory."""
    rng = random.Random(12)
    data_dir = tmp_path_factory.mktemp("planted")
    languages = list(SYLLABLES) * 30
    texts = [generate_words(rng, 150, language) for language in languages]
    texts[3] = generate_words(rng, 100_000)
    benchmark_words = generate_words(rng, 15)
    rows = [
        (
            doc_id,
            " ".join(texts[doc_id]),
            languages[doc_id],
            ["a", "b", "c", None][doc_id % 7 % 4],
        )
        for doc_id in CLEAN_DOC_IDS
    ]
    rows += [
        (200, None, "west", "a"),
        (201, "", None, None),
        (202, "1 2 3", "west", "a"),
    ]
    rows += [
        rows[0],
        (300, rows[1][1], None, "b"),
        (None, " ".join(replace_random_words(rng, texts[2], 2)), None, "b"),
    ]
    rows += [
        (400, " ".join(generate_words(rng, 200) + benchmark_words[2:12]), "west", "a")
    ]
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, "mine")
    documents = [
        dict(zip(("doc_id", "text", "lang", "source"), row)) | extra_columns
        for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(documents), data_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [" ".join(benchmark_words)]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_keeps_clean_documents(spark, planted_dir):
    docs = read_corpus_table(spark, planted_dir, "documents")
    columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, planted_dir))
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs.select("doc_id").collect()
        )
    assert ids_by_stage["language_id"] == Counter([*CLEAN_DOC_IDS, 0, 300, None, 400])
    assert ids_by_stage["near_dedup"] == Counter([*CLEAN_DOC_IDS, 400])
    assert ids_by_stage["decontamination"] == Counter(CLEAN_DOC_IDS)
    assert ids_by_stage["mixing"].keys() <= CLEAN_DOC_IDS and set(
        ids_by_stage["mixing"].values()
    ) == {1, 2}
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"] and docs.columns == [
        *columns,
        "shard",
        "slot",
    ]
    assert_conflicting_columns_preserved(docs)
    assignment_columns = ("doc_id", "shard", "slot")
    assert values(
        corpus_pipeline.run(spark, planted_dir), *assignment_columns
    ) == values(docs, *assignment_columns)


@pytest.mark.parametrize(
    "name, dropped",
    [("near_dedup", [0, 300, None]), ("decontamination", [400]), ("sharding", [])],
)
def test_downstream_stages_handle_unfiltered_input(spark, planted_dir, name, dropped):
    docs = read_corpus_table(spark, planted_dir, "documents")
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, planted_dir)
    assert Counter(values(docs, "doc_id")) == Counter(
        [*values(result, "doc_id"), *zip(dropped)]
    )


def test_empty_corpus_produces_no_shards(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).isEmpty()
