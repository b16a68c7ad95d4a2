"""Tests for benchmark overlap against a brute-force sliding-window reference. The benchmark items are synthetic."""

from random import Random

import pytest
from pyspark.sql.functions import col

from staywise.llm import decontamination, frames, sql
from staywise.llm.decontamination import find_overlap, remove_documents, remove_spans
from staywise.llm.queries import benchmark_overlap
from staywise.sources.scratch import local_table
from tests.llm.brute_force import overlap
from tests.llm.corpus import make_documents, with_conflicting_columns
from tests.support import assert_same_rows

ITEM_SCHEMA = "item_id long, text string"
QUESTION = "What is the colour of the tenth door?"


def random_texts(seed, count, max_words):
    """Generate texts from a vocabulary small enough that windows repeat, overlap and match multiple items."""
    rng = Random(seed)
    fragments = [
        word + separator
        for word in ("a", "A", "b", "é", "É", "7")
        for separator in (" ", ", ", "\n", "_")
    ]
    return [
        (i, "".join(rng.choices(fragments, k=rng.randrange(max_words))))
        for i in range(count)
    ]


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, -1])
def test_find_overlap_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    items = [
        *(item for item in random_texts("items", 12, 12) if len(item[1]) > 6),
        (None, "b 7 b"),
        (20, None),
    ] * 2
    docs = [
        *random_texts("docs", 60, 40),
        (None, "b 7 b"),
        (1, "a b 7 b"),
        (1, "a b 7 b"),
        (70, None),
    ]
    actual = find_overlap(
        make_documents(spark, docs),
        local_table(spark, items, ITEM_SCHEMA),
        window_words=4,
    )
    assert_same_rows(
        actual, [(doc_id, text, *overlap(text, items, 4)) for doc_id, text in docs]
    )


def test_hash_collision_does_not_cause_false_positive(spark, monkeypatch):
    original_windows = decontamination._windows
    monkeypatch.setattr(
        decontamination,
        "_windows",
        lambda *args: original_windows(*args).withColumn("hash", col("width")),
    )
    docs = make_documents(
        spark, [(1, QUESTION), (2, QUESTION.replace("tenth", "ninth"))]
    )
    assert [
        row.doc_id
        for row in remove_documents(
            docs, local_table(spark, [(1, QUESTION)], ITEM_SCHEMA)
        ).collect()
    ] == [2]


def test_removes_only_contaminated_spans_or_documents(spark):
    benchmark = with_conflicting_columns(
        local_table(spark, [(1, QUESTION)], ITEM_SCHEMA), "doc_id"
    )
    clean_rows = [(3, "What is the colour of the sky?"), (4, None), (None, "")]
    contaminated_rows = [
        (1, f"* Quiz: {QUESTION.upper()}\nRed, É. {QUESTION}"),
        (2, QUESTION),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, clean_rows + contaminated_rows), "hit_words", "item_id"
    )
    redacted_docs = remove_spans(docs, benchmark)
    filtered_docs = remove_documents(docs, benchmark)
    assert redacted_docs.dtypes == filtered_docs.dtypes == docs.dtypes
    assert_same_rows(
        [row[:2] for row in redacted_docs.collect()],
        [*clean_rows, (1, "* Quiz: Red, É. "), (2, "")],
    )
    assert_same_rows([row[:2] for row in filtered_docs.collect()], clean_rows)


def test_empty_benchmark_produces_no_matches(spark):
    actual = find_overlap(
        make_documents(spark, [(1, QUESTION)]), local_table(spark, [], ITEM_SCHEMA)
    )
    assert_same_rows(actual, [(1, QUESTION, 8, [], [])])


def test_query_matches_reference_sql(spark, corpus_dir, corpus_database):
    actual = benchmark_overlap(spark, corpus_dir)
    reference = corpus_database.sql(sql.BENCHMARK_OVERLAP)
    expected = reference.fetchall()
    assert (
        actual.columns == list(reference.columns)
        and sum(row[-1] for row in expected) > 1
    )
    assert_same_rows(actual, expected)


def test_empty_table_returns_no_rows(spark, empty_dir):
    assert benchmark_overlap(spark, empty_dir).collect() == []
