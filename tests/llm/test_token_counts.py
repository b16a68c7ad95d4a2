"""Test the block-based separator scan against a sequential scan of each file."""

import numpy as np
import pytest

from staywise.llm.storage import list_files
from staywise.llm.token_counts import document_lengths
from staywise.sources.scratch import local_table
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows

EOS_TOKEN_ID = 0x0101
FILES_SCHEMA = "path string, size long"
TOKEN_SEQUENCES = {
    "ordinary": [1, 2, 3, EOS_TOKEN_ID, 4, EOS_TOKEN_ID, 5, 6, EOS_TOKEN_ID],
    "empty documents": [EOS_TOKEN_ID, EOS_TOKEN_ID, 7, EOS_TOKEN_ID, EOS_TOKEN_ID],
    "open end": [1, EOS_TOKEN_ID, 2, 3],
    "no separator": [9] * 50,
    "long document": [1, EOS_TOKEN_ID, *[8] * 500, EOS_TOKEN_ID, 2, EOS_TOKEN_ID],
    "separator bytes across tokens": [0x0100, 0x0001, 0x0100, EOS_TOKEN_ID],
    "nothing": [],
    "random": np.random.default_rng(0).choice([EOS_TOKEN_ID, 1, 2, 3, 4], 400).tolist(),
}


def iter_expected_document_spans(file_name, tokens):
    start = doc_index = 0
    for offset, token in enumerate(tokens):
        if token == EOS_TOKEN_ID:
            yield file_name, doc_index, start, offset - start, True
            start, doc_index = offset + 1, doc_index + 1
    if start < len(tokens):
        yield file_name, doc_index, start, len(tokens) - start, False


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1 << 20), ("<u2", 3), (">i4", 7)]
)
def test_document_lengths_are_independent_of_block_size(
    spark, tmp_path, dtype, block_tokens
):
    for name, tokens in TOKEN_SEQUENCES.items():
        (tmp_path / name).write_bytes(
            np.array(tokens, dtype).tobytes() + b"\x01" * (name == "ordinary")
        )
    files_df = list_files(spark, str(tmp_path))
    input_df = files_df.union(files_df).union(
        local_table(spark, [(None, 4), ("absent", None), ("absent", 0)], FILES_SCHEMA)
    )
    actual = document_lengths(
        with_conflicting_columns(input_df), EOS_TOKEN_ID, dtype, block_tokens
    ).collect()
    expected = [
        row
        for name, tokens in TOKEN_SEQUENCES.items()
        for row in iter_expected_document_spans(name, tokens)
    ]
    assert_same_rows(
        [(row.path.rpartition("/")[2], *row[1:]) for row in actual], expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        document_lengths(local_table(spark, [], FILES_SCHEMA), EOS_TOKEN_ID).collect()
        == []
    )


def test_rejects_separator_outside_dtype_range(spark):
    with pytest.raises(ValueError, match="70000"):
        document_lengths(local_table(spark, [], FILES_SCHEMA), 70_000)
