"""Tests for language identification: held-out accuracy, mixed-language spans, and Viterbi against exhaustive search."""

import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from staywise.llm.language_id import LanguageIdentifier, viterbi
from staywise.llm.queries import document_languages
from staywise.llm.scripts import alphabet
from staywise.sources.scratch import ResultTooLargeError, local_table
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    make_documents,
    with_conflicting_columns,
)
from tests.support import get_query_plan

ENGLISH = "the weather was fine and they walked through the woods with their children"
FINNISH = "sää oli kaunis ja he kävelivät metsän läpi lastensa kanssa yhdessä"
RUSSIAN = "погода была хорошая и они шли через лес со своими детьми"
LABELLED_TEXTS = [
    *[(ENGLISH, "en")] * 2,
    (FINNISH, "fi"),
    (RUSSIAN, "ru"),
    (None, "en"),
    ("123", "fi"),
    ("x", None),
]


@pytest.fixture(scope="module")
def labelled(spark):
    return local_table(spark, LABELLED_TEXTS, "text string, lang string")


@pytest.fixture(scope="module")
def identifier(labelled):
    return LanguageIdentifier.fit(with_conflicting_columns(labelled, "label"))


def identify(spark, identifier, texts, **options):
    return identifier.identify(
        make_documents(spark, enumerate(texts)), **options
    ).collect()


@pytest.mark.parametrize("penalty", [0.0, 0.7, 50.0])
def test_viterbi_finds_best_path_for_each_sequence(penalty):
    lengths = np.array([0, 5, 1, 6, 0, 6, 3, 0])
    scores = np.random.default_rng(1).normal(size=(lengths.sum(), 3))
    states = viterbi(scores, lengths, penalty)
    for sequence_scores, actual_path in zip(
        np.split(scores, lengths.cumsum()), np.split(states, lengths.cumsum())
    ):
        path_scores = {
            path: sum(row[state] for row, state in zip(sequence_scores, path))
            - penalty * sum(a != b for a, b in pairwise(path))
            for path in product(range(3), repeat=len(sequence_scores))
        }
        assert tuple(actual_path) == max(path_scores, key=path_scores.get)


def test_splits_words_at_script_boundaries():
    text = "Abc漢字かな, été 12 мир"
    words = alphabet().words(pa.array([None, "\u0301 1", text]))
    assert set(words.owner) == {2}
    actual = [
        text[start : start + length] for start, length in zip(words.start, words.length)
    ]
    assert actual == "Abc 漢字 かな été мир".split()


def test_splits_mixed_language_text_into_spans(spark, identifier):
    text = f"😀 {ENGLISH}. {FINNISH}! {ENGLISH} лес {ENGLISH} 漢字"
    [row] = identify(spark, identifier, [text])
    assert [text[span.start : span.end] for span in row.spans] == [
        ENGLISH,
        FINNISH,
        ENGLISH,
        "лес",
        ENGLISH,
        "漢字",
    ]
    assert [span.lang for span in row.spans] == ["en", "fi", "en", "ru", "en", "und"]
    assert row.lang_pred == "en"
    assert row.score == pytest.approx(
        3 * sum(map(str.isalpha, ENGLISH)) / sum(map(str.isalpha, text))
    )


def test_switch_penalty_prevents_span_for_single_foreign_word(spark, identifier):
    text = f"{ENGLISH} kaunis {ENGLISH}"
    assert len(identify(spark, identifier, [text])[0].spans) == 1
    assert len(identify(spark, identifier, [text], switch_penalty=1.0)[0].spans) == 3


def test_falls_back_to_script_when_no_ngram_is_known(spark, identifier):
    rows = identify(spark, identifier, ["щэф", "漢字", None, "", "42 ..."])
    assert [(row.lang_pred, row.score) for row in rows] == [
        ("ru", 1.0),
        ("en", 0.0),
        *[("und", 0.0)] * 3,
    ]


def test_preserves_rows_without_shuffle_regardless_of_ids_and_columns(
    spark, identifier
):
    rows = [(None, FINNISH), (7, f"{ENGLISH} " * 8_000), (7, RUSSIAN), (7, RUSSIAN)]
    predictions = identifier.identify(
        with_conflicting_columns(make_documents(spark, rows), "score")
    )
    assert predictions.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "score",
        "lang_pred",
        "spans",
    ]
    assert [(row.doc_id, row.lang_pred, row.row) for row in predictions.collect()] == [
        (doc_id, lang, {"row": 1})
        for doc_id, lang in [(None, "fi"), (7, "en"), (7, "ru"), (7, "ru")]
    ]
    assert "Exchange" not in get_query_plan(predictions)


def test_predicts_undetermined_without_training_labels(spark, labelled):
    [row] = identify(
        spark, LanguageIdentifier.fit(labelled.filter("lang IS NULL")), [ENGLISH]
    )
    assert (row.lang_pred, row.score, row.spans) == ("und", 0.0, [])


def test_rejects_too_many_languages(labelled):
    with pytest.raises(ResultTooLargeError):
        LanguageIdentifier.fit(labelled, max_languages=2)


def test_predicts_language_of_held_out_documents(spark, corpus_dir, corpus):
    rows_by_id = {
        row.doc_id: row for row in document_languages(spark, corpus_dir).collect()
    }
    is_correct = []
    for doc in corpus["documents"]:
        row = rows_by_id.pop(doc["doc_id"])
        assert row.held_out == (zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1)
        assert (row.lang_pred == "und") != any(map(str.isalpha, doc["text"] or ""))
        assert 0 <= row.score <= 1
        is_correct += (
            [row.lang_pred == doc["lang"]] if row.held_out and doc["lang"] else []
        )
    assert not rows_by_id and np.mean(is_correct) >= 0.97


def test_empty_table_returns_no_rows(spark, empty_dir):
    assert document_languages(spark, empty_dir).collect() == []
