"""Tests that byte pair encoding matches tiktoken and that decoding round-trips exactly."""

from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from staywise.llm.bpe import BytePairEncoding
from staywise.llm.queries import load_production_encoding, token_digests
from staywise.sources.scratch import local_table
from tests.llm.brute_force import tiktoken_for
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    make_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_query_plan, track_task_function_sizes

# Assorted whitespace, digits, letters and marks; the last two characters are letters added in recent Unicode versions.
TEXT_FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0\u3000'.=1²٣aeéß漢😀\u0301\U00031350\ua7c0",
    "  ",
    "'s",
    "'LL",
    "the",
    "aaa",
]
SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def encoding():
    return load_production_encoding()


@pytest.mark.parametrize("shared_bytes", [0, 2_000])
def test_token_ids_match_tiktoken_and_round_trip(spark, encoding, shared_bytes):
    rng = Random(shared_bytes)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(60))) for _ in range(300)
    ]
    texts += [
        None,
        "a" * 20_001,
        " " * 3_000,
        "=" * 1_001,
        "".join(rng.choices("abcdefgh", k=2_000)),
    ]
    docs = make_documents(
        spark, [(i % 7 or None, text) for i, text in enumerate(texts * 2)]
    ).coalesce(2)
    encoded = encoding.encode(
        with_conflicting_columns(docs, "token_ids"), shared_bytes=shared_bytes
    )
    assert encoded.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES, "token_ids"]
    assert "Exchange" not in get_query_plan(encoded)
    rows = encoded.select("token_ids", encoding.decode(col("token_ids"))).collect()
    reference = tiktoken_for(encoding)
    for text, (ids, decoded) in zip(texts * 2, rows, strict=True):
        assert (ids, decoded) == (
            reference.encode_ordinary(text or ""),
            (text or "").encode(),
        )


def test_all_vocabulary_merges_match_tiktoken(spark, encoding):
    # With a letter appended, few words are tokens themselves, so they have to go through the BPE merges.
    words = [token.decode(errors="ignore") + "q" for token in encoding.ranks]
    texts = ["\n".join(words[start::50]) for start in range(50)]
    encoded = encoding.encode(make_documents(spark, enumerate(texts)))
    reference = tiktoken_for(encoding)
    assert [row.token_ids for row in encoded.collect()] == [
        reference.encode_ordinary(text) for text in texts
    ]


def test_task_closures_do_not_embed_common_words(spark, monkeypatch):
    rng = Random(0)
    text = " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=12)) for _ in range(10_000)
    )
    docs = make_documents(spark, enumerate([text, text]))
    closure_sizes = track_task_function_sizes(monkeypatch)
    assert [
        row.token_ids
        for row in BytePairEncoding(SINGLE_BYTE_RANKS).encode(docs).collect()
    ] == [list(text.encode())] * 2
    assert max(closure_sizes) < 20_000


def test_query_plans_do_not_inline_vocabulary_or_alphabet(spark, encoding, monkeypatch):
    text = "a wordlet, that wordlet again, and a rarelet"
    docs = make_documents(spark, [(1, text)])
    plan_sizes = []

    def track_plan_size(action):
        def wrapper(df):
            plan_sizes.append(len(get_query_plan(df, "formatted")))
            return action(df)

        return wrapper

    monkeypatch.setattr(type(docs), "collect", track_plan_size(type(docs).collect))
    monkeypatch.setattr(
        type(docs), "write", property(track_plan_size(type(docs).write.fget))
    )
    assert encoding.encode(docs).select(
        encoding.decode(col("token_ids"))
    ).collect() == [(text.encode(),)]
    assert max(plan_sizes) < 50_000


def test_two_vocabularies_coexist_in_non_active_session(spark):
    other_session = spark.newSession()
    first, second = (
        BytePairEncoding(SINGLE_BYTE_RANKS | {token: 256}) for token in (b"ab", b"cd")
    )
    decoded = [
        encoding.decode(col("token_ids"), other_session) for encoding in (first, second)
    ]
    docs = make_documents(other_session, [(1, "abcd")]).withColumns(
        {"system": lit(""), "session": lit("")}
    )
    assert first.encode(docs).select("token_ids", *decoded).collect() == [
        ([256, 99, 100], b"abcd", b"cdcd")
    ]


def test_merges_lowest_rank_first_and_leftmost_on_ties(spark):
    encoding = BytePairEncoding(
        SINGLE_BYTE_RANKS | {b"bc": 256, b"ab": 257, b"aa": 258, b"abc": 259}
    )
    encoded = encoding.encode(make_documents(spark, enumerate(["abcd", "aaa", "aaab"])))
    assert [row.token_ids for row in encoded.collect()] == [
        [259, 100],
        [258, 97],
        [258, 257],
    ]


def test_decoding_keeps_partial_characters_and_skips_unknown_ids(spark):
    ids = local_table(
        spark,
        [([0xC3],), ([0xC3, 999, None, -1, 0xA9],), ([],), (None,)],
        "ids array<int>",
    )
    decoded = ids.select(
        BytePairEncoding(SINGLE_BYTE_RANKS).decode(col("ids"))
    ).collect()
    assert [row[0] for row in decoded] == [b"\xc3", "é".encode(), b"", None]


def test_rejects_vocabulary_missing_single_byte_tokens():
    with pytest.raises(ValueError, match="256"):
        BytePairEncoding({b"a": 0})


def test_token_digests_match_reference(spark, corpus_dir, corpus, encoding):
    reference, expected = tiktoken_for(encoding), []
    for doc in corpus["documents"]:
        ids = reference.encode_ordinary(doc["text"] or "")
        digests = [
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), doc["text"] or "")
        ]
        expected.append((doc["doc_id"], len(ids), *digests))
    assert_same_rows(token_digests(spark, corpus_dir), expected)


def test_empty_table_returns_no_rows(spark, empty_dir):
    assert token_digests(spark, empty_dir).collect() == []
