"""Test each corpus pipeline stage against a brute-force reference, using the previous stage's output as input."""

from hashlib import sha256

import pytest

import corpus_pipeline
from staywise.llm.queries import load_production_encoding
from staywise.sources.scratch import local_table, materialize
from tests.llm import brute_force
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_same_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def stages(spark, corpus, corpus_dir):
    """Run the pipeline and return each stage's input and output rows, keyed by stage name."""
    rows = [tuple(doc.values()) for doc in corpus["documents"]]
    # Change only the line breaks to create a duplicate that only the SimHash fingerprint can detect.
    rewrapped_text = max(
        (doc["text"] for doc in corpus["documents"] if doc["lang"]), key=len
    ).replace("\n", "  ")
    edge_cases = [
        (2000, rewrapped_text),
        (None, generate_text("no id", 3)),
        *[(2001, generate_text("twice", 3))] * 2,
        (2002, "漢字だけ"),
    ]
    docs_df = local_table(
        spark,
        [
            *rows,
            *((doc_id, text, None, None, len(text)) for doc_id, text in edge_cases),
        ],
        DOCUMENTS_SCHEMA,
    )
    docs_df = materialize(
        with_conflicting_columns(docs_df, "score", "removed").coalesce(2), "input"
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, corpus_dir), name)
        assert docs_df.dtypes == input_df.dtypes or stage is corpus_pipeline.encode
        results[name] = input_df.collect(), docs_df.collect()
    return results


def test_language_id_keeps_labelled_documents_and_drops_unidentified_ones(stages):
    input_rows, output_rows = stages["language_id"]
    dropped_rows = [row for row in input_rows if row not in output_rows]
    assert len(output_rows) + len(dropped_rows) == len(input_rows) and not any(
        row.lang for row in dropped_rows
    )
    assert {row.text for row in dropped_rows} >= {None, "", "12345 !?", "漢字だけ"}


def test_line_dedup_removes_duplicate_lines_and_drops_blank_documents(stages):
    input_rows, output_rows = stages["line_dedup"]
    docs = sorted(
        {row[:2] for row in input_rows}, key=lambda doc: (doc[0] is not None, doc[0])
    )
    cleaned_texts = dict(
        zip(docs, brute_force.remove_repeated_lines(text for _, text in docs))
    )
    expected = [
        (row.doc_id, cleaned_texts[row[:2]])
        for row in input_rows
        if cleaned_texts[row[:2]].strip()
    ]
    assert_same_rows([row[:2] for row in output_rows], expected)
    assert len(output_rows) < len(input_rows) and all(
        row.n_chars in (None, len(row.text)) for row in output_rows
    )


def test_near_dedup_keeps_one_document_per_group(stages):
    input_rows, output_rows = stages["simhash_near_dedup"]
    sorted_rows = sorted(input_rows, key=lambda row: (row.doc_id is None, row.doc_id))
    groups = brute_force.hamming_groups(
        {index: brute_force.simhash(row.text) for index, row in enumerate(sorted_rows)}
    )
    assert_same_rows(
        output_rows, [sorted_rows[index] for index in set(groups.values())]
    )
    assert 2000 in {row.doc_id for row in input_rows} - {
        row.doc_id for row in output_rows
    }


def test_decontamination_drops_documents_with_benchmark_overlap(stages, corpus):
    input_rows, output_rows = stages["decontamination"]
    benchmark_items = [tuple(item.values()) for item in corpus["benchmark"]]
    assert_same_rows(
        output_rows,
        [
            row
            for row in input_rows
            if not brute_force.overlap(row.text, benchmark_items)[1]
        ],
    )
    assert len(output_rows) < len(input_rows)


def test_byte_pair_encoding_matches_tiktoken(stages):
    input_rows, output_rows = stages["byte_pair_encoding"]
    tokenizer = brute_force.tiktoken_for(load_production_encoding())
    assert_same_rows(
        [(row.doc_id, row.decoded_sha256, row.token_ids) for row in output_rows],
        [
            (
                row.doc_id,
                sha256(row.text.encode()).hexdigest(),
                tokenizer.encode_ordinary(row.text),
            )
            for row in input_rows
        ],
    )


def test_language_id_without_labels_drops_only_texts_without_letters(spark, corpus_dir):
    docs_df = local_table(
        spark,
        [
            (doc_id, text, None, None, None)
            for doc_id, text in enumerate(["a", "1", None])
        ],
        DOCUMENTS_SCHEMA,
    )
    assert [
        row.text
        for row in corpus_pipeline.keep_known_languages(
            spark, docs_df, corpus_dir
        ).collect()
    ] == ["a"]


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).collect() == []
