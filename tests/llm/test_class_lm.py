"""Tests for the class bigram model against brute-force counts, and for exchange clustering on a synthetic grammar."""

import zlib
from collections import Counter
from itertools import pairwise
from math import log10
from random import Random

import numpy as np
import pytest

from staywise.llm.class_lm import ClassBigramModel
from staywise.llm.exchange import log_likelihood, move_gains
from staywise.llm.queries import document_perplexities
from tests.llm.brute_force import whitespace_tokenize
from tests.llm.corpus import make_documents, with_conflicting_columns
from tests.support import assert_same_rows

END_TOKEN = ""
GRAMMAR = [
    ["the", "a", "some"],
    ["dog", "cat", "bird", "fox", "owl"],
    ["runs", "sleeps", "eats", "hides"],
]


def generate_sentences(seed, count):
    rng = Random(seed)
    return [
        " ".join(map(rng.choice, GRAMMAR * rng.randint(1, 3))) for _ in range(count)
    ]


def tokenize(text):
    return [*whitespace_tokenize(text), END_TOKEN]


TRAINING_TEXTS = [
    *generate_sentences("training", 300),
    None,
    "",
    "The Unicorn\truns",
    "a yeti hides",
    "a yeti hides",
]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model whose lexicon holds only the grammar's words, so other words are scored through the join."""
    docs = with_conflicting_columns(
        make_documents(spark, enumerate(TRAINING_TEXTS))
    ).coalesce(2)
    return ClassBigramModel.fit(docs, n_classes=8, passes=4, shared_bytes=155)


def test_move_gains_match_full_recomputation():
    rng = np.random.default_rng(0)
    counts = rng.integers(0, 4, (9, 9))
    classes = rng.integers(0, 3, 9)

    def count_class_bigrams(assignments):
        membership = np.eye(4)[assignments]
        return membership.T @ counts @ membership

    for unit in range(9):
        other_membership = np.eye(4)[classes] * (np.arange(9) != unit)[:, None]
        context_counts = (
            counts[unit] @ other_membership,
            counts[:, unit] @ other_membership,
            counts[unit, unit],
        )
        log_likelihoods = [
            log_likelihood(
                count_class_bigrams(np.where(np.arange(9) == unit, target, classes))
            )
            for target in range(4)
        ]
        expected = np.array(log_likelihoods) - log_likelihood(
            count_class_bigrams(classes)
        )
        assert move_gains(
            count_class_bigrams(classes), classes[unit], *context_counts
        ) == pytest.approx(expected)


def test_classes_do_not_mix_parts_of_speech(model):
    classes = {
        row.word.decode(): row.word_class for row in model.word_classes().collect()
    }
    class_sets = [
        {classes[word] for word in part_of_speech} for part_of_speech in GRAMMAR
    ]
    assert len(set.union(*class_sets)) == sum(map(len, class_sets))


def test_scores_match_product_of_transition_and_emission_probabilities(spark, model):
    assert b"yeti" not in model.lexicon.words.to_pylist()
    classes = {
        row.word.decode(): row.word_class for row in model.word_classes().collect()
    }
    counts = Counter(token for text in TRAINING_TEXTS for token in tokenize(text))
    transition_counts = Counter(
        (classes[a], classes[b])
        for text in TRAINING_TEXTS
        for a, b in pairwise([END_TOKEN, *tokenize(text)])
    )
    class_totals = [
        0.1
        + sum(
            count + 0.1 for word, count in counts.items() if classes[word] == word_class
        )
        for word_class in range(8)
    ]

    def compute_probability(previous, word):
        successor_counts = [
            count
            for (source_class, _), count in transition_counts.items()
            if source_class == classes[previous]
        ]
        word_class = classes[word]
        transition = (
            transition_counts[classes[previous], word_class]
            + len(successor_counts) * class_totals[word_class] / sum(class_totals)
        ) / (sum(successor_counts) + len(successor_counts))
        return transition * (counts[word] + 0.1) / class_totals[word_class]

    assert 0.99 < sum(compute_probability("the", word) for word in counts) < 1
    rows = [
        (None, None),
        (1, "a YETI runs"),
        (1, "a YETI runs"),
        (1, "runs unicorn a"),
        (2, "the owl eats " * 30_000),
    ]
    expected = []
    for doc_id, text in rows:
        bigrams = Counter(pairwise([END_TOKEN, *tokenize(text)]))
        score = sum(
            count * log10(compute_probability(*bigram))
            for bigram, count in bigrams.items()
        )
        expected.append(
            (
                doc_id,
                bigrams.total(),
                bigrams.total(),
                score,
                10 ** (-score / bigrams.total()),
            )
        )
    actual = (
        model.score(with_conflicting_columns(make_documents(spark, rows), "score"))
        .drop("base_score")
        .collect()
    )
    assert_same_rows(
        sorted(actual, key=lambda row: row[3]), sorted(expected, key=lambda row: row[3])
    )


def test_clusters_all_words_in_large_vocabulary_by_context(spark):
    """All 24,000 words share a suffix, so only context distinguishes the nouns from the verbs."""
    templates = ["the {} runs", "we {} it"]
    texts = [templates[i % 2].format(f"{i:05}ling") for i in range(24_000)] * 5
    fitted_model = ClassBigramModel.fit(
        make_documents(spark, enumerate(texts)).coalesce(2), n_classes=8, passes=4
    )
    rows = [
        row
        for row in fitted_model.word_classes().collect()
        if row.word.endswith(b"ling")
    ]
    noun_classes, verb_classes = (
        {row.word_class for row in rows if int(row.word[:5]) % 2 == parity}
        for parity in range(2)
    )
    assert len(rows) == 24_000 and not noun_classes & verb_classes


@pytest.mark.parametrize("shared_bytes", [0, 60])
def test_lexicon_size_does_not_affect_classes_or_scores(spark, model, shared_bytes):
    docs = make_documents(spark, enumerate(TRAINING_TEXTS)).coalesce(2)
    small_lexicon_model = ClassBigramModel.fit(
        docs, n_classes=8, passes=4, shared_bytes=shared_bytes
    )
    assert len(small_lexicon_model.lexicon.words) < len(model.lexicon.words)
    assert np.array_equal(small_lexicon_model.bigrams, model.bigrams)
    assert sorted(small_lexicon_model.word_classes().collect()) == sorted(
        model.word_classes().collect()
    )
    unseen_docs = make_documents(
        spark,
        enumerate(
            [*generate_sentences("unseen", 20), None, "owl owl gnu yeti the", "gnu"]
        ),
    )
    assert_same_rows(
        small_lexicon_model.score(unseen_docs), model.score(unseen_docs).collect()
    )


def test_model_fitted_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    model = ClassBigramModel.fit(make_documents(spark, []), passes=1)
    [row] = model.score(make_documents(spark, [(1, "two words")])).collect()
    assert (model.train_tokens, row.n_tokens, row.n_known, row.base_score) == (
        0,
        3,
        0,
        0.0,
    ) and row.score < 0


def test_query_returns_exact_counts_and_beats_unigram_baseline_on_held_out_text(
    spark, corpus_dir, corpus
):
    tokens_by_doc = {
        doc["doc_id"]: tokenize(doc["text"]) for doc in corpus["documents"]
    }
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in tokens_by_doc
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if not held_out[doc_id]
        for token in tokens
    )
    total = counts.total()
    expected = []
    for doc_id, tokens in tokens_by_doc.items():
        base_score = sum(
            log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in tokens
        )
        expected.append(
            (
                doc_id,
                held_out[doc_id],
                len(tokens),
                sum(token in counts for token in tokens),
                total,
                base_score,
            )
        )
    rows = document_perplexities(spark, corpus_dir).collect()
    assert_same_rows([row[:6] for row in rows], expected)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_empty_table_returns_no_rows(spark, empty_dir):
    assert document_perplexities(spark, empty_dir).collect() == []
