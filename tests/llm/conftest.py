import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import CORPUS_TABLES
from tests.support import sample_dir


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory) -> str:
    """Return a directory of sample corpus tables with nulls injected into non-ID columns and extra columns added."""
    output_dir = tmp_path_factory.mktemp("corpus")
    rng = random.Random(11)
    for name in CORPUS_TABLES:
        table = pq.read_table(f"{sample_dir()}/{name}.parquet")
        rows = [
            {
                **row,
                **{
                    column: None
                    for column in table.column_names[1:]
                    if rng.random() < 0.02
                },
            }
            for row in table.to_pylist()
        ]
        table = pa.Table.from_pylist(rows, table.schema)
        for extra_column in ("score", "size", "held_out"):
            table = table.append_column(extra_column, pa.array(["mine"] * len(rows)))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in CORPUS_TABLES:
        pq.write_table(
            pq.read_table(f"{sample_dir()}/{name}.parquet").slice(0, 0),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
