"""Removing lines that many documents share, such as menus, footers and licence notes. Built-in functions only."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    length,
    lit,
    lower,
    md5,
    octet_length,
    posexplode_outer,
    sequence,
    size,
    transform,
    translate,
    unhex,
    when,
)

from draftmill.llm.frames import row_key, get_unused_column_name
from draftmill.operators.joins import lookup_join
from draftmill.sources.scratch import materialize, stores_result

_ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends, and with A to Z in lower case."""
    trimmed = btrim(line, lit(_ASCII_WHITESPACE))
    # `lower` is many times faster than `translate`, but would also fold letters beyond ASCII.
    is_ascii = octet_length(line) == length(line)
    return when(is_ascii, lower(trimmed)).otherwise(
        translate(trimmed, ascii_uppercase, ascii_lowercase)
    )


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 3,
    min_length: int = 20,
    keep_last: bool = True,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop the lines whose `line_key` has `min_length` characters or more and is in `min_documents` or more.

    With `keep_last`, the document with the largest id that holds such a line keeps it. Every input row comes
    back, with the other lines of its text in order, `n_lines` before dropping and `n_dropped`.

    Lines are counted by their 128-bit hashes, first per document and then per line, so a line that every
    document has is no hot key. The texts move once at most, to meet the positions that they lose.

    A null or empty text is one empty line and stays as it is; a text that loses all its lines becomes empty.
    Rows equal in id and text count as one document and are treated alike. A null id is the smallest.
    An empty table gives no rows, and input columns named `n_lines` or `n_dropped` are replaced.
    """
    link, doomed, lines = (
        get_unused_column_name(docs, stem) for stem in ("_link", "_doomed", "_lines")
    )
    split = F.split(coalesce(text, lit("")), "\n")
    narrow = docs.select(row_key(key, text), key, split).toDF("row_key", "id", "lines")
    positions = _find_line_positions_to_drop(
        narrow, min_documents, min_length, keep_last
    ).toDF(link, doomed)
    marked = (
        docs.withColumn(link, row_key(key, text))
        .join(positions, link, "left")
        .withColumn(lines, split)
    )

    kept = array_except(sequence(lit(0), size(lines) - 1), doomed)
    rebuilt = array_join(transform(kept, lambda position: get(lines, position)), "\n")
    results = {
        text: when(col(doomed).isNull() | col(text).isNull(), col(text)).otherwise(
            rebuilt
        ),
        "n_lines": size(lines).cast("long"),
        "n_dropped": coalesce(array_size(doomed), lit(0)).cast("long"),
    }
    return marked.withColumns(results).drop(link, doomed, lines)


@stores_result
def _find_line_positions_to_drop(
    docs: DataFrame, min_documents: int, min_length: int, keep_last: bool
) -> DataFrame:
    """For each document that loses lines, their positions."""
    lines = docs.select(
        "row_key", "id", posexplode_outer("lines").alias("position", "line")
    )
    long_lines = lines.filter(
        length(btrim("line", lit(_ASCII_WHITESPACE))) >= min_length
    )
    hashed = materialize(
        long_lines.withColumn("line", unhex(md5(line_key(col("line")))))
    )
    counts = hashed.groupBy("line").agg(
        count_distinct("row_key").alias("documents"), F.max("id").alias("keeper")
    )
    doomed = lookup_join(
        hashed, counts.filter(col("documents") >= min_documents), ["line"], "inner"
    )
    if keep_last:
        doomed = doomed.filter(~col("id").eqNullSafe(col("keeper")))
    return doomed.groupBy("row_key").agg(collect_set("position").alias("positions"))
