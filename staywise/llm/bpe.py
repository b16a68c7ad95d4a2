"""Byte-level byte pair encoding (BPE) and decoding with Spark's higher-order functions.

Merges are applied by an ``aggregate`` over a word's bytes that looks up ranks in a literal map. The most frequent
words of the corpus, up to a fixed size budget, are encoded once each and cached in shared storage for all tasks. The
remaining rare words are encoded inline by the same expression, so documents are never shuffled.
"""

from __future__ import annotations

import base64
import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    array_repeat,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    inline,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    split,
    substring,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from staywise.llm.batches import to_list_array, iter_blocks, sizes_to_offsets
from staywise.llm.frames import let, pack_row, session_constant, unpack_row
from staywise.llm.rank_map import RANK_ZERO, RankMap
from staywise.llm.vocabulary import select_frequent_words
from staywise.sources.scratch import local_table, materialize
from staywise.sources.task_files import read_parts

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# During merging, a word is a byte array with one four-byte UTF-8 symbol per token, starting at this code point.
# The fixed width lets a pair be sliced without a scan, and a merge is a replace that cannot match partial tokens.
_FIRST_SYMBOL = 0x10000
_SYMBOL_BYTES = 4
# Appended to a word that has no mergeable pair left.
_DONE_MARKER = "."
_WORDS_PER_BATCH = 1 << 20
_SHARED_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.list_(pa.int32())})


@dataclass(frozen=True)
class BytePairEncoding:
    """A trained BPE vocabulary: each token's rank, which is also its id, and the pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must rank all 256 single bytes")

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> BytePairEncoding:
        """Read a ``.tiktoken`` file, where each line holds a base64-encoded token and its rank."""
        fields = Path(path).read_bytes().split()
        return cls(
            dict(
                zip(
                    map(base64.b64decode, fields[::2]),
                    map(int, fields[1::2]),
                    strict=True,
                )
            ),
            pattern,
        )

    @property
    def n_ids(self) -> int:
        """The largest token id plus one."""
        return max(self.ranks.values()) + 1

    def encode(
        self, docs: DataFrame, text_column: str = "text", shared_bytes: int = 16 << 20
    ) -> DataFrame:
        """Add or replace the ``token_ids`` column. No text is treated as a special token.

        Null and empty texts produce no tokens, and texts and words are never truncated. ``shared_bytes`` limits the
        size of the word cache that all tasks read from shared storage and does not affect the result.
        """
        spark = docs.sparkSession
        text = coalesce(col(text_column).cast("string"), lit(""))
        words = regexp_extract_all(text, lit(_to_java_pattern(spark, self.pattern)), 0)
        counts = docs.select(explode(words).alias("word")).groupBy("word").count()
        frequent = select_frequent_words(
            materialize(counts.filter(col("count") > 1), "words"), shared_bytes
        )
        repartitioned = materialize(
            frequent.select("word").repartition(spark.sparkContext.defaultParallelism),
            "common-words",
        )
        rank_map = self._rank_map()
        encoded = rank_map.bind(
            lambda lookup_rank: self._encode_word(col("word"), lookup_rank), spark
        )
        word_cache = materialize(
            repartitioned.select(col("word").cast("binary"), encoded.alias("ids")),
            "word-ids",
        )
        # List the vocabulary first so that a word matching a token exactly is encoded as that token.
        uris = [*self._whole_words(spark).inputFiles(), *word_cache.inputFiles()]

        @arrow_udf("struct<runs: array<array<int>>, rare: array<string>>")
        def encode_shared(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            shared_words, shared_ids = _read_shared_vocabulary(uris)
            for column in columns:
                for block in iter_blocks(column, _WORDS_PER_BATCH):
                    yield _encode_shared_words(block, shared_words, shared_ids)

        def encode_rare(lookup_rank: Callable[[Column], Column]) -> Column:
            def append_word_ids(run: Column, word: Column) -> Column:
                return array(
                    run,
                    when(word.isNull(), array()).otherwise(
                        self._encode_word(word, lookup_rank)
                    ),
                )

            return flatten(
                flatten(zip_with("placed.runs", "placed.rare", append_word_ids))
            )

        return unpack_row(
            pack_row(docs, placed=encode_shared(words)),
            token_ids=rank_map.bind(encode_rare, spark),
        )

    def decode(self, token_ids: Column, spark: SparkSession | None = None) -> Column:
        """Decode an array of token ids to bytes, skipping null and unknown ids. A null array decodes to null.

        Use the returned column with DataFrames from ``spark``, which defaults to the active session.
        """
        id_to_token = [None] * self.n_ids
        for token, rank in self.ranks.items():
            id_to_token[rank] = token
        # These casts preserve the bytes, and concat_ws runs in linear time whereas an aggregate would not.
        table = session_constant(
            spark or SparkSession.active(),
            id_to_token,
            "array<binary>",
            cast_to="array<string>",
        )
        decoded = concat_ws(
            "", transform(token_ids, lambda token_id: get(table, token_id))
        )
        return when(token_ids.isNotNull(), decoded.cast("binary"))

    def _whole_words(self, spark: SparkSession) -> DataFrame:
        """Materialize the vocabulary with each token as ``word`` and its id as a one-element ``ids`` array."""
        ids = to_list_array(
            np.arange(len(self.ranks) + 1), pa.array(self.ranks.values(), pa.int32())
        )
        # Use a single row, since each row of a local table is a separate object in every copy of the query plan.
        words = pa.table(
            {
                "word": [list(self.ranks)],
                "ids": to_list_array(np.array([0, len(ids)]), ids),
            }
        )
        return materialize(
            spark.createDataFrame(words).select(inline(arrays_zip("word", "ids"))),
            "tokens",
        )

    def _rank_map(self) -> RankMap:
        """Build the map from token pair to merge rank."""
        merges = (
            (_find_last_merge(token, self.ranks), rank)
            for token, rank in self.ranks.items()
        )
        return RankMap.build(
            {_ranks_to_symbols(*pair).encode(): rank for pair, rank in merges if pair},
            self.n_ids,
        )

    def _encode_word(
        self, word: Column, lookup_rank: Callable[[Column], Column]
    ) -> Column:
        """Encode one word: starting from its bytes, merge the lowest-ranked adjacent pair until none can be merged.

        In a trained vocabulary a merge only creates pairs of higher rank, so all occurrences of a pair can be merged
        in one step, and a long run of the same byte takes few steps.
        """

        def merge_step(tokens: Column, symbol_table: Column) -> Column:
            def get_pair(pos: Column) -> Column:
                return substring(tokens, pos, 2 * _SYMBOL_BYTES)

            def merge_best_pair(ranks: Column) -> Column:
                min_rank = array_min(ranks)
                best_pair = get_pair(
                    array_position(ranks, min_rank) * _SYMBOL_BYTES
                    + (1 - _SYMBOL_BYTES)
                )
                token = substring(
                    symbol_table,
                    min_rank.bitwiseXOR(RANK_ZERO) * _SYMBOL_BYTES + 1,
                    _SYMBOL_BYTES,
                )
                merged = replace(
                    tokens.cast("string"),
                    best_pair.cast("string"),
                    token.cast("string"),
                ).cast("binary")
                finished = concat(tokens, lit(_DONE_MARKER.encode()))
                return when(min_rank < RANK_ZERO + self.n_ids, merged).otherwise(
                    finished
                )

            size = length(tokens)
            starts = sequence(lit(1), size - _SYMBOL_BYTES, lit(_SYMBOL_BYTES))
            next_tokens = let(
                transform(
                    transform(starts, lambda pos: xxhash64(get_pair(pos))), lookup_rank
                ),
                merge_best_pair,
            )
            return when(
                (size % _SYMBOL_BYTES > 0) | (size == _SYMBOL_BYTES), tokens
            ).otherwise(next_tokens)

        all_bytes = bytes(range(256))
        byte_symbols = _ranks_to_symbols(
            *(self.ranks[bytes([byte])] for byte in all_bytes)
        )
        initial = translate(
            F.decode(word.cast("binary"), "ISO-8859-1"),
            all_bytes.decode("latin-1"),
            byte_symbols,
        )
        steps = array_repeat(lit(0), octet_length(word) - 1)
        encoded = let(
            lit(_ranks_to_symbols(*range(self.n_ids)).encode()),
            lambda symbol_table: aggregate(
                steps,
                initial.cast("binary"),
                lambda tokens, _: merge_step(tokens, symbol_table),
            ),
        )
        symbols = split(replace(encoded.cast("string"), lit(_DONE_MARKER)), "")
        return transform(symbols, lambda symbol: F.ascii(symbol) - _FIRST_SYMBOL)


def _to_java_pattern(spark: SparkSession, pattern: str) -> str:
    """Enable Unicode character classes in the pattern and add letters and numbers newer than the JVM's Unicode."""
    for char_class, members in _unicode_classes().items():
        # Pass the characters as a row, since a parameter would be inlined in the plan and the result column name.
        members_df = local_table(spark, [(members,)], "members string")
        unknown = members_df.select(regexp_replace("members", char_class, "")).first()[
            0
        ]
        code_points = np.array(list(map(ord, unknown)))
        runs = (
            np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
            if unknown
            else []
        )
        if ranges := "".join(rf"\x{{{run[0]:X}}}-\x{{{run[-1]:X}}}" for run in runs):
            pattern = pattern.replace(
                char_class, rf"[{char_class}[\p{{Cn}}&&[{ranges}]]]"
            )
    return f"(?U){pattern}"


@cache
def _unicode_classes() -> dict[str, str]:
    alnum_chars = list(filter(str.isalnum, map(chr, range(sys.maxunicode + 1))))
    return {
        rf"\p{{{category}}}": "".join(
            c for c in alnum_chars if unicodedata.category(c)[0] == category
        )
        for category in "LN"
    }


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Return the ids of the only pair that can merge into ``token``, or ``[]`` if earlier merges leave no pair."""
    rank = ranks[token]
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        min_rank, i = min(
            (ranks.get(left + right, rank), i)
            for i, (left, right) in enumerate(pairwise(parts))
        )
        if min_rank >= rank:
            break
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts] if len(parts) == 2 else []


def _ranks_to_symbols(*ranks: int) -> str:
    return "".join([chr(_FIRST_SYMBOL + rank) for rank in ranks])


def _read_shared_vocabulary(uris: Iterable[str]) -> list[pa.Array]:
    """Read the cached words and their token ids from the given files, as one array each."""
    table = pa.concat_tables(part.cast(_SHARED_SCHEMA) for part in read_parts(uris))
    return [column.combine_chunks() for column in table]


def _encode_shared_words(
    word_lists: pa.ListArray, shared_words: pa.Array, shared_ids: pa.ListArray
) -> pa.StructArray:
    """Return each word list's cache misses (``rare``) and the ``runs`` of cached ids before, between and after them."""
    words = word_lists.flatten()
    # Build the hash table from this batch's words only; it is far smaller than one over all shared words.
    distinct = words.cast(shared_words.type).dictionary_encode()
    shared_codes = pc.index_in(shared_words, value_set=distinct.dictionary)
    codes = np.arange(len(distinct.dictionary), dtype=np.int32)
    shared_indices = pc.index_in(codes, value_set=shared_codes).take(distinct.indices)
    ids = shared_ids.take(shared_indices)
    id_offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    rare_indices = np.flatnonzero(
        shared_indices.is_null().to_numpy(zero_copy_only=False)
    )
    text_offsets = sizes_to_offsets(word_lists.value_lengths().to_numpy())
    rare_offsets = np.searchsorted(rare_indices, text_offsets)
    runs = to_list_array(
        id_offsets[np.sort(np.concatenate([text_offsets, rare_indices]))], ids.flatten()
    )
    return pa.StructArray.from_arrays(
        [
            to_list_array(rare_offsets + np.arange(len(rare_offsets)), runs),
            to_list_array(rare_offsets, words.take(rare_indices)),
        ],
        ["runs", "rare"],
    )
