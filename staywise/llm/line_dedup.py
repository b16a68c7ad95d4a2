"""Remove exact and near-duplicate lines from a corpus, using only DataFrame functions.

Lines are shuffled as 128-bit hashes and exact duplicates are aggregated, so even a line in a third of all documents
costs one row per task. Only lines that share a blocking key with a different line are reread as text for the
edit-distance join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    first,
    lit,
    octet_length,
    posexplode,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from staywise.llm.edit_join import (
    SegmentIndex,
    allowed_edits,
    with_blocking_keys,
    find_candidate_ids,
)
from staywise.llm.frames import (
    document_key,
    lookup,
    pack_row,
    unpack_row,
    drop_positions,
)
from staywise.sources.scratch import materialize

MAX_DISTANCE = 2
MIN_LENGTH = 20

_LINE_HASH_COLUMNS = ("id", "check")


def deduplicate_lines(
    docs: DataFrame,
    max_distance: int = MAX_DISTANCE,
    min_length: int = MIN_LENGTH,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines that are within ``max_distance`` edits of any earlier line in the corpus. All rows are kept.

    Lines are split on line feeds and ordered by document id (nulls first), then by position. Blank lines are always
    kept. A few edits can change a short line entirely, so if the longer of two lines has fewer than ``min_length``
    characters, the threshold scales down in proportion: by default, one edit per ten characters, up to two.

    Adds ``n_lines``, counted before deduplication, and ``removed``: for each removed line, its zero-based
    ``line_no``, the ``source_id`` and ``source_line_no`` of an earlier line that it duplicates, and their
    ``distance``. Input columns with these two names are replaced. A null text stays null and has no lines. Rows with
    the same id and text are treated as one document and get the same result; different texts with the same id are
    ordered by hash.
    """
    lines = _explode_lines(docs, id_column, text_column)
    distinct_lines = _distinct_lines(lines, max_distance, min_length)
    candidate_ids = lookup(find_candidate_ids(distinct_lines), "id").hinted
    candidate_lines = (
        lines.join(candidate_ids, "id", "left_semi")
        .groupBy("line")
        .agg(F.min("place").alias("place"))
    )
    index = SegmentIndex.build(candidate_lines, max_distance, min_length)
    near_duplicates = lookup(
        index.earlier_matches().withColumnRenamed("place", "first")
    )

    is_near_duplicate = col("earlier").isNotNull()
    is_exact_duplicate = col("place") != col("first")
    duplicated = distinct_lines.join(near_duplicates.hinted, "first", "left").filter(
        (col("copies") > 1) | is_near_duplicate
    )
    matches = duplicated.select(*_LINE_HASH_COLUMNS, "first", "earlier", "distance")
    source = when(is_exact_duplicate, col("first")).otherwise(col("earlier"))
    removal = struct(
        "place.line_no",
        source["doc_id"].alias("source_id"),
        source["line_no"].alias("source_line_no"),
        when(is_exact_duplicate, 0).otherwise(col("distance")).alias("distance"),
    )
    # Matches and removals grow with the corpus, so use shuffle joins, which split partitions skewed by hot lines.
    lines_to_remove = lines.join(matches, list(_LINE_HASH_COLUMNS)).filter(
        is_exact_duplicate | is_near_duplicate
    )
    by_document = lines_to_remove.groupBy("place.key").agg(
        sort_array(collect_set(removal)).alias("removed")
    )
    removals = materialize(by_document, "removals")

    text = col("row")[text_column]
    removed = col("removed")
    deduplicated_text = array_join(
        drop_positions(_split_lines(text), removed["line_no"]), "\n"
    )
    return unpack_row(
        pack_row(docs, key=document_key(id_column, text_column)).join(
            removals, "key", "left"
        ),
        **{text_column: when(removed.isNull(), text).otherwise(deduplicated_text)},
        n_lines=coalesce(array_size(_split_lines(text)), lit(0)).cast("long"),
        removed=coalesce(removed, array()),
    )


def is_blank(text: Column) -> Column:
    """Return whether a text is empty or contains only whitespace."""
    return ~text.rlike(r"(?U)\S")


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _explode_lines(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return one row per non-blank ``line``, with its corpus position (``place``) and both halves of its hash."""
    keyed_docs = docs.select(
        id_column, document_key(id_column, text_column), text_column
    ).toDF("doc_id", "key", "text")
    lines = keyed_docs.select(
        "doc_id", "key", posexplode(_split_lines(col("text"))).alias("line_no", "line")
    )
    return lines.filter(~is_blank(col("line"))).select(
        struct("doc_id", "key", "line_no").alias("place"),
        xxhash64("line").alias("id"),
        xxhash64(octet_length("line"), "line").alias("check"),
        "line",
    )


def _distinct_lines(lines: DataFrame, max_distance: int, min_length: int) -> DataFrame:
    """Materialize each distinct line's blocking keys, ``first`` position and ``copies`` count, without its text."""
    # A line needs no blocking keys if no edits are allowed even against its longest possible match.
    may_match = (
        allowed_edits(col("length") + max_distance, max_distance, min_length) > 0
    )
    aggregated = (
        with_blocking_keys(lines, max_distance)
        .groupBy(*_LINE_HASH_COLUMNS)
        .agg(
            F.min("place").alias("first"),
            count("*").alias("copies"),
            *(
                first(when(may_match, col(name))).alias(name)
                for name in ("segments", "probes")
            ),
        )
    )
    return materialize(aggregated, "lines")
