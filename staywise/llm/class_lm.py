"""A class-based bigram language model (Brown et al., 1992), for scoring documents by perplexity.

P(word | previous word) = P(class | previous class) * P(word | class). Texts are split on ASCII whitespace, with A to
Z lowercased. Each text gets one end token, which also serves as the context of its first word.

The exact count and class of every token are stored in a table. The most frequent tokens are also sent to the tasks.
The rest are resolved by a join, which therefore has no hot keys and shuffles only a small part of the corpus. The
lookup path affects neither the model nor the scores.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    struct,
)

from staywise.llm.batches import (
    to_list_array,
    iter_blocks,
    sizes_to_offsets,
    chunk_ranges,
)
from staywise.llm.exchange import (
    CONTEXTS_SCHEMA,
    exchange_classes,
    count_partial_contexts,
)
from staywise.llm.vocabulary import select_frequent_words, rank_words
from staywise.sources.scratch import materialize

# Unknown words and words below the minimum count are bucketed by suffix checksum, and each bucket is clustered whole.
_SUFFIX_BYTES = 4
_SUFFIX_BUCKETS = 4096
_TOKENS_PER_BATCH = 1 << 19
# ``rare`` holds a text's out-of-lexicon tokens, each with its index (``at``) into the units or classes in ``nearby``.
_EXCERPT_SCHEMA = "rare array<struct<word: binary, at: int>>, nearby array<int>"
_PARTIAL_SCORE_SCHEMA = f"n_tokens long, n_known long, count_score double, class_score double, {_EXCERPT_SCHEMA}"


@dataclass(frozen=True)
class Lexicon:
    """The most frequent tokens and their counts, in descending order of frequency.

    The top ``clustered`` tokens of the full vocabulary each form their own clustering unit. There may be more of
    them than the lexicon holds.
    """

    words: pa.Array
    counts: np.ndarray
    clustered: int

    @property
    def units(self) -> int:
        """The number of clustering units: individual tokens followed by suffix buckets."""
        return self.clustered + _SUFFIX_BUCKETS

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's lexicon index and unit. Missing tokens get -1 and the unit of their suffix bucket."""
        indices = pc.index_in(tokens, value_set=self.words).fill_null(-1).to_numpy()
        is_bucketed = (indices < 0) | (indices >= self.clustered)
        units = indices.copy()
        units[is_bucketed] = self.clustered + _suffix_buckets(
            tokens.filter(is_bucketed)
        )
        return indices, units


@dataclass(frozen=True)
class ClassBigramModel:
    """A fitted model: the token table, each unit's class, class bigram counts and distinct token counts per class."""

    words: DataFrame
    lexicon: Lexicon
    classes: np.ndarray
    bigrams: np.ndarray
    class_words: np.ndarray
    smoothing: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_column: str = "text",
        n_classes: int = 32,
        passes: int = 8,
        smoothing: float = 0.1,
        min_count: int = 5,
        shared_bytes: int = 8 << 20,
    ) -> ClassBigramModel:
        """Fit the model on all tokens of all rows. Null texts are treated as empty, and rows are not deduplicated.

        Tokens with at least ``min_count`` occurrences are clustered individually. The rest have too few contexts, so
        they are clustered by suffix bucket. The buckets also determine the class of unknown tokens.
        ``shared_bytes`` limits the size of the lexicon sent to the tasks and does not affect the model.
        """
        texts = docs.select(col(text_column).cast("string").alias("text"))
        partial_counts = texts.mapInArrow(_count_tokens, "word binary, count long")
        counts = materialize(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
            "token-counts",
        )
        sort_keys = [("count", "descending"), ("word", "ascending")]
        frequent = (
            select_frequent_words(counts, shared_bytes).toArrow().sort_by(sort_keys)
        )
        ranked = rank_words(counts.filter(col("count") >= min_count))
        lexicon = Lexicon(
            frequent["word"].combine_chunks(),
            frequent["count"].to_numpy(),
            ranked.count(),
        )
        partial_bigrams = _count_frequent_bigrams(texts, lexicon).union(
            _count_rare_bigrams(texts, lexicon, ranked)
        )
        classes, bigrams = exchange_classes(
            partial_bigrams, lexicon.units, n_classes, passes
        )
        vocabulary = ranked.unionByName(
            counts.filter(col("count") < min_count), allowMissingColumns=True
        )
        words = materialize(
            _assign_word_classes(vocabulary, lexicon.clustered, classes), "word-classes"
        )
        class_sizes = dict(words.groupBy("word_class").count().collect())
        class_words = np.array(
            [class_sizes.get(class_id, 0) for class_id in range(n_classes)]
        )
        return cls(words, lexicon, classes, bigrams, class_words, smoothing)

    @property
    def train_tokens(self) -> int:
        """The number of tokens in the training data."""
        return int(self.bigrams.sum())

    def word_classes(self) -> DataFrame:
        """Return the vocabulary as ``word, count, word_class``. The end token is the empty word."""
        return self.words

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each row's id, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.

        ``score`` is the log10 probability of the whole text. A class emits each of its tokens, and one unknown token,
        in proportion to the count plus ``smoothing``. ``base_score`` is the unigram baseline, computed with all tokens
        in one class. A null or empty text contains only the end token. Rows with null or duplicate ids are scored
        independently, and other columns are ignored. A model fitted on no rows treats every token as unknown.
        """
        lexicon = self.lexicon
        classes = self.classes
        smoothing = self.smoothing
        transition_scores = self._class_steps()

        @arrow_udf(_PARTIAL_SCORE_SCHEMA)
        def compute_partial_scores(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            # Score out-of-lexicon tokens as unknown; the join below corrects those that are in the vocabulary.
            log_counts = np.log10(np.append(lexicon.counts, 0) + smoothing)
            for tokens, offsets in _tokenize_blocks(columns):
                indices, units = lexicon.look_up(tokens)
                class_ids, is_rare = classes[units], indices < 0
                token_metrics = [
                    (~is_rare).astype(np.int64),
                    log_counts[indices],
                    transition_scores[np.roll(class_ids, 1), class_ids],
                ]
                sums = [
                    np.add.reduceat(values, offsets[:-1]) for values in token_metrics
                ]
                yield pa.StructArray.from_arrays(
                    [
                        np.diff(offsets),
                        *sums,
                        *_build_excerpts(tokens, offsets, is_rare, class_ids),
                    ],
                    [
                        "n_tokens",
                        "n_known",
                        "count_score",
                        "class_score",
                        "rare",
                        "nearby",
                    ],
                )

        @arrow_udf("double")
        def compute_class_correction(
            excerpt_values: pa.Array, matches: pa.Array
        ) -> pa.Array:
            assumed = excerpt_values.flatten().to_numpy()
            actual = _fill_rare_values(excerpt_values, matches)
            deltas = (
                transition_scores[np.roll(actual, 1), actual]
                - transition_scores[np.roll(assumed, 1), assumed]
            )
            return pa.array(np.add.reduceat(deltas, _starts(excerpt_values)))

        scored = docs.select(
            id_column, compute_partial_scores(col(text_column).cast("string"))
        ).toDF("id", "part")
        partial_scores = materialize(
            scored.select(monotonically_increasing_id().alias("row"), "id", "part.*"),
            "scores",
        )
        matched_words = partial_scores.select("row", inline("rare")).join(
            self.words, "word"
        )
        corrections = matched_words.groupBy("row").agg(
            count("*").alias("n_found"),
            F.sum(log10(col("count") / smoothing + 1)).alias("found_score"),
            _collect_rare_values("word_class"),
        )
        count_score = col("count_score") + coalesce("found_score", lit(0.0))
        n_tokens = col("n_tokens")
        unigram_mass = self.train_tokens + smoothing * (int(self.class_words.sum()) + 1)
        corrected = partial_scores.join(corrections, "row", "left").withColumn(
            "change", compute_class_correction("nearby", "found")
        )
        score = count_score + col("class_score") + col("change")
        return corrected.select(
            col("id").alias(id_column),
            n_tokens,
            (col("n_known") + coalesce("n_found", lit(0))).alias("n_known"),
            (count_score - n_tokens * math.log10(unigram_mass)).alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / n_tokens).alias("perplexity"),
        )

    def _class_steps(self) -> np.ndarray:
        """Return the matrix of log10(P(class | previous class) / smoothed class count).

        Multiplying the ratio by a token's smoothed count gives its probability. Transitions are interpolated with
        the class priors using Witten-Bell smoothing.
        """
        class_counts = self.bigrams.sum(axis=0) + self.smoothing * (
            self.class_words + 1
        )
        n_successors = np.count_nonzero(self.bigrams, axis=1, keepdims=True).clip(min=1)
        transitions = self.bigrams + n_successors * class_counts / class_counts.sum()
        return np.log10(
            transitions / transitions.sum(axis=1, keepdims=True) / class_counts
        )


def _tokenize_blocks(
    columns: Iterator[pa.Array],
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield each block's flattened tokens and text offsets. Rolling by one aligns each token with its predecessor."""
    for column in columns:
        for texts in iter_blocks(column.cast(pa.string())):
            trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.fill_null("")))
            # Splitting yields an empty word after a trailing space or for an empty text; this is the end token.
            terminated = pc.ascii_ltrim_whitespace(
                pc.binary_join_element_wise(trimmed, "", " ")
            )
            tokens = pc.ascii_split_whitespace(terminated)
            yield tokens.flatten().cast(pa.binary()), sizes_to_offsets(
                tokens.value_lengths().to_numpy()
            )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tokens, _ in _tokenize_blocks(batch["text"] for batch in batches):
        yield pa.record_batch(tokens.value_counts().flatten(), names=["word", "count"])


def _suffix_buckets(tokens: pa.Array) -> np.ndarray:
    suffixes = pc.binary_slice(
        tokens, -_SUFFIX_BYTES, np.iinfo(np.int32).max
    ).dictionary_encode()
    buckets = np.array(
        [
            zlib.crc32(suffix) % _SUFFIX_BUCKETS
            for suffix in suffixes.dictionary.to_pylist()
        ],
        np.int32,
    )
    return buckets[suffixes.indices.to_numpy()]


def _count_frequent_bigrams(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute partial counts of the bigrams with both tokens in the lexicon."""

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, _ in _tokenize_blocks(batch["text"] for batch in batches):
            indices, units = lexicon.look_up(tokens)
            mask = (indices >= 0) & np.roll(indices >= 0, 1)
            yield count_partial_contexts(
                np.roll(units, 1)[mask], units[mask], lexicon.units
            )

    return texts.mapInArrow(count_bigrams, CONTEXTS_SCHEMA)


def _count_rare_bigrams(
    texts: DataFrame, lexicon: Lexicon, ranked: DataFrame
) -> DataFrame:
    """Compute partial counts of the bigrams with an out-of-lexicon token, joining to ``ranked`` to resolve units."""
    n_units = lexicon.units

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, offsets in _tokenize_blocks(batch["text"] for batch in batches):
            indices, units = lexicon.look_up(tokens)
            yield pa.record_batch(
                _build_excerpts(tokens, offsets, indices < 0, units),
                names=["rare", "nearby"],
            )

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunk_ranges(
                batch["nearby"].value_lengths().to_numpy(), _TOKENS_PER_BATCH
            ):
                excerpt_values, matches, positions = batch[start:end].columns
                units = _fill_rare_values(excerpt_values, matches)
                is_rare = (
                    np.bincount(
                        _flat_indices(excerpt_values, positions, positions.flatten()),
                        minlength=len(units),
                    )
                    > 0
                )
                mask = is_rare | np.roll(is_rare, 1)
                yield count_partial_contexts(
                    np.roll(units, 1)[mask], units[mask], n_units
                )

    excerpts = materialize(
        texts.mapInArrow(extract_excerpts, _EXCERPT_SCHEMA).withColumn(
            "row", monotonically_increasing_id()
        ),
        "rare",
    )
    rare_words = ranked.filter(col("rank") >= len(lexicon.words))
    matched_ranks = (
        excerpts.select("row", inline("rare"))
        .join(rare_words, "word")
        .groupBy("row")
        .agg(_collect_rare_values("rank"))
    )
    return (
        excerpts.join(matched_ranks, "row", "left")
        .select("nearby", "found", "rare.at")
        .mapInArrow(count_bigrams, CONTEXTS_SCHEMA)
    )


def _build_excerpts(
    tokens: pa.Array, offsets: np.ndarray, is_rare: np.ndarray, values: np.ndarray
) -> list[pa.Array]:
    """Build the ``_EXCERPT_SCHEMA`` columns from the ``values`` of rare tokens, their neighbours and end tokens.

    Each excerpt keeps its end token, so rolling any concatenation of excerpts preserves all bigrams with a rare token.
    """
    mask = is_rare | np.roll(is_rare, 1) | np.roll(is_rare, -1)
    mask[offsets[1:] - 1] = True
    output_indices = sizes_to_offsets(mask)
    rare_offsets = sizes_to_offsets(is_rare)[offsets]
    positions = output_indices[:-1][is_rare] - np.repeat(
        output_indices[offsets[:-1]], np.diff(rare_offsets)
    )
    words = pa.StructArray.from_arrays(
        [tokens.filter(is_rare), positions.astype(np.int32)], ["word", "at"]
    )
    return [
        to_list_array(rare_offsets, words),
        to_list_array(output_indices[offsets], values[mask].astype(np.int32)),
    ]


def _collect_rare_values(column: str) -> Column:
    """Aggregate the positions and joined values of an excerpt's rare tokens into ``found``."""
    return collect_list(struct("at", col(column).cast("int").alias("value"))).alias(
        "found"
    )


def _fill_rare_values(excerpt_values: pa.Array, matches: pa.Array) -> np.ndarray:
    """Flatten the excerpts and overwrite matched positions with the values in ``matches``."""
    values = excerpt_values.flatten().to_numpy().copy()
    entries = matches.flatten()
    values[_flat_indices(excerpt_values, matches, entries.field("at"))] = entries.field(
        "value"
    ).to_numpy()
    return values


def _flat_indices(
    excerpt_values: pa.Array, lists: pa.Array, positions: pa.Array
) -> np.ndarray:
    """Convert excerpt-relative ``positions`` to flattened indices. ``lists`` has one list of entries per excerpt."""
    return (
        np.repeat(
            _starts(excerpt_values), lists.value_lengths().fill_null(0).to_numpy()
        )
        + positions.to_numpy()
    )


def _starts(lists: pa.Array) -> np.ndarray:
    return sizes_to_offsets(lists.value_lengths().to_numpy())[:-1]


def _assign_word_classes(
    vocabulary: DataFrame, n_clustered: int, classes: np.ndarray
) -> DataFrame:
    """Replace each word's ``rank`` with its ``word_class``, falling back to the suffix bucket if the rank is null."""

    @arrow_udf("int")
    def get_word_class(words: pa.Array, ranks: pa.Array) -> pa.Array:
        units = pc.coalesce(
            ranks, pa.array(n_clustered + _suffix_buckets(words), ranks.type)
        )
        return pa.array(classes[units.to_numpy()], pa.int32())

    return vocabulary.select(
        "word", "count", get_word_class("word", "rank").alias("word_class")
    )
