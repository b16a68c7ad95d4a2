"""Test edit distance, the edit-distance join and line deduplication against brute-force references."""

from itertools import batched, combinations
from random import Random

import pytest
from pyspark.sql.functions import col, least, levenshtein, lit

from staywise.llm import edit_join, frames
from staywise.llm.edit_distance import bounded_distance
from staywise.llm.edit_join import SegmentIndex
from staywise.llm.line_dedup import deduplicate_lines
from staywise.llm.queries import deduplicated_lines
from staywise.sources.scratch import local_table
from tests.llm.brute_force import edit_distance, remove_repeated_lines
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

ALPHABET = "abé😀"


def apply_random_edits(rng, text, num_edits):
    for _ in range(num_edits):
        position = rng.choice(
            [0, len(text), rng.randint(0, len(text)), rng.randint(0, len(text))]
        )
        text = (
            text[:position]
            + rng.choice(["", *ALPHABET])
            + text[position + rng.randrange(2) :]
        )
    return text


def generate_near_duplicate_lines(seed, lengths, copies):
    """Generate shuffled groups of lines a few edits apart, for lengths chosen to span length-bucket boundaries."""
    rng = Random(seed)
    originals = ["".join(rng.choices(ALPHABET, k=length)) for length in lengths]
    lines = [
        apply_random_edits(rng, line, rng.randrange(5))
        for line in originals
        for _ in range(copies)
    ]
    return rng.sample(lines, len(lines))


@pytest.mark.parametrize("limit", [0, 1, 2, 5])
def test_bounded_distance_matches_levenshtein(spark, limit):
    rng = Random(limit)
    texts = [
        "".join(rng.choices(ALPHABET, k=rng.choice([0, 1, 3, 8, 70, 200])))
        for _ in range(1500)
    ]
    edited_texts = [apply_random_edits(rng, text, rng.randrange(9)) for text in texts]
    pairs_df = local_table(spark, zip(texts, edited_texts), "a string, b string")
    distances = [bounded_distance(col("a"), col("b"), limit), levenshtein("a", "b")]
    actual, expected = zip(
        *pairs_df.select(
            *(least(distance, lit(limit + 1)) for distance in distances)
        ).collect()
    )
    assert actual == expected and set(actual) == set(range(limit + 2))


@pytest.mark.parametrize("limit", [1, 3])
def test_edit_join_finds_all_pairs_within_limit(spark, monkeypatch, limit):
    monkeypatch.setattr(edit_join, "BUCKET_LINES", 3)
    lines = list(
        enumerate(
            dict.fromkeys(
                generate_near_duplicate_lines(
                    limit, [0, 2, 7, 15, 17, 31, 35, 64, 71, 128, 143], copies=25
                )
            )
        )
    )
    distances = [
        (j, i, edit_distance(a, b, limit)) for (i, a), (j, b) in combinations(lines, 2)
    ]
    index = SegmentIndex.build(
        local_table(spark, lines, "place int, line string"), limit
    )
    assert_same_rows(
        index.all_pairs(), [pair for pair in distances if pair[2] <= limit]
    )


def test_removed_lines_reference_earlier_lines_with_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    lines = generate_near_duplicate_lines(
        "documents", [3, 19, 21, 32, 40, 63, 130], copies=40
    )
    texts = [
        "\n".join([*doc_lines, "", "a line in every document"])
        for doc_lines in batched(lines, 4)
    ]
    rows = sorted(deduplicate_lines(make_documents(spark, enumerate(texts))).collect())
    assert [row.text for row in rows] == remove_repeated_lines(texts)
    for row in rows:
        assert (row.n_lines, len(row.text.split("\n"))) == (6, 6 - len(row.removed))
        for line_no, source_id, source_line_no, distance in row.removed:
            line = texts[row.doc_id].split("\n")[line_no]
            source_line = texts[source_id].split("\n")[source_line_no]
            assert (source_id, source_line_no) < (row.doc_id, line_no)
            assert edit_distance(line, source_line, 2) == distance <= 2


def test_short_lines_have_lower_edit_threshold(spark):
    first = [
        "Posted 3 days ago",
        "Share with a friend",
        "Read more",
        "Open on Monday",
        "cat",
    ]
    second = [
        "Posted 5 days ago",
        "Share with a friend!!",
        "Read more!",
        "Open on Sunday",
        "car",
    ]
    rows = sorted(
        deduplicate_lines(
            make_documents(spark, enumerate(map("\n".join, (first, second))))
        ).collect()
    )
    assert [row.text.split("\n") for row in rows] == [first, second[3:]]
    assert [removal.distance for removal in rows[1].removed] == [1, 2, 1]


def test_handles_nulls_duplicate_rows_long_lines_and_conflicting_columns(spark):
    long_line = generate_text("line", 20_000)
    cases = [
        (None, "shared\nfirst", "shared\nfirst"),
        *[(1, "twice\nshared\ntwice", "twice")] * 2,
        (2, None, None),
        (3, "", ""),
        (4, " \n \n", " \n \n"),
        (5, long_line, long_line),
        (6, f"x{long_line}y\nend", "end"),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, [case[:2] for case in cases]), "removed"
    )
    deduplicated_df = deduplicate_lines(docs_df)
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "removed",
        "n_lines",
    ]
    actual = [(row.doc_id, row.text, row.line) for row in deduplicated_df.collect()]
    assert_same_rows(actual, [(doc_id, text, {"line": 1}) for doc_id, _, text in cases])


def test_query_deduplicates_sample_corpus(spark, corpus_dir, corpus):
    docs = sorted((doc["doc_id"], doc["text"]) for doc in corpus["documents"])
    rows = sorted(deduplicated_lines(spark, corpus_dir).collect())
    assert [row.text for row in rows] == remove_repeated_lines(text for _, text in docs)
    assert [row.n_removed > 0 for row in rows] == [
        row.text != text for row, (_, text) in zip(rows, docs)
    ]


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert deduplicated_lines(spark, empty_dir).collect() == []
