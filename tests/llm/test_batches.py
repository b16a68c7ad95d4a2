"""Tests that columns are processed in size-bounded blocks without dropping or reordering rows."""

import pyarrow as pa
import pytest

from staywise.llm.batches import iter_blocks, map_by_length

COLUMNS = [
    [],
    [None],
    ["", None, ""],
    ["x" * 50, "a", None, "é" * 9, "b", "a", "y" * 50, ""],
]


@pytest.mark.parametrize("texts", COLUMNS)
def test_iter_blocks_yields_all_rows_in_order(texts):
    assert [
        text
        for block in iter_blocks(pa.array(texts, pa.string()), 10)
        for text in block.to_pylist()
    ] == texts


@pytest.mark.parametrize("texts", COLUMNS)
def test_map_by_length_preserves_input_order(texts):
    results = map_by_length(pa.array(texts, pa.string()), lambda block: block, 10)
    assert [text for result in results for text in result.to_pylist()] == texts


def test_map_by_length_batches_long_texts_together():
    def get_max_length(block):
        return pa.repeat(max(map(len, block.to_pylist())), len(block))

    texts = (["x" * 10] + ["y"] * 10) * 4
    [result] = map_by_length(pa.array(texts), get_max_length, 20)
    assert result.to_pylist() == list(map(len, texts))
