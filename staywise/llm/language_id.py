"""Language identification for texts that may mix languages.

A word's script rules out the languages that do not use it. The remaining languages are scored by naive Bayes over
the word's hashed character n-grams, and Viterbi decoding assigns each word a language, penalizing every switch.
The model has a fixed size per language and is trained on all labelled texts; inference needs no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, lit, struct

from staywise.llm.batches import (
    BLOCK_BYTES,
    to_list_array,
    iter_blocks,
    map_by_length,
    sizes_to_offsets,
    chunk_ranges,
)
from staywise.llm.frames import pack_row, unpack_row
from staywise.llm.scripts import NUM_SCRIPTS, Alphabet, Words, alphabet
from staywise.sources.scratch import collect_bounded

UNDETERMINED = "und"
# In natural-log units. Switching to another language and back takes about three clearly foreign words.
SWITCH_PENALTY = 20.0

_MAX_NGRAM_ORDER = 4
_BUCKET_BITS = 18
_BUCKETS = 1 << _BUCKET_BITS
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
# Interpolation weight of the cross-language mean in each language's n-gram distribution.
_SMOOTHING = 0.02
# Minimum fraction of a language's letters that must be in a script for the language to count as using it.
_MIN_SCRIPT_SHARE = 0.02
_EXCLUDED_SCORE = -1e6
_LETTERS_PER_BATCH = 1 << 16
# Inference uses several dozen times as much memory as the input text.
_BYTES_PER_BATCH = 1 << 20
_RESULT_SCHEMA = "struct<lang_pred: string, score: double, spans: array<struct<start: long, end: long, lang: string>>>"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model: log priors, n-gram weights and script flags, one column per language, most frequent first."""

    languages: tuple[str, ...]
    priors: np.ndarray
    weights: np.ndarray
    written_in: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_column: str = "text",
        label_column: str = "lang",
        max_languages: int = 256,
    ) -> LanguageIdentifier:
        """Train on every row that has both a text and a label. Rows are not deduplicated.

        The model takes 1 MB per language. Raises an error if there are more than ``max_languages`` distinct labels.
        """
        labelled = docs.select(
            col(label_column).cast("string").alias("label"),
            col(text_column).alias("text"),
        )
        label_counts = collect_bounded(
            labelled.select("label").dropna().groupBy("label").count(),
            max_languages,
            "languages",
        )
        label_counts = dict(sorted(label_counts, key=lambda row: (-row[1], row[0])))
        languages = tuple(label_counts)
        char_table = alphabet()

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _count_features(batches, languages, char_table)

        partial_counts = labelled.dropna().mapInArrow(
            count_partition, "feature long, language long, count long"
        )
        totals = (
            partial_counts.groupBy("feature", "language")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts = np.zeros((_BUCKETS + NUM_SCRIPTS, len(languages)), np.float32)
        counts[totals["feature"].to_numpy(), totals["language"].to_numpy()] = totals[
            "count"
        ].to_numpy()

        ngram_freqs, script_freqs = (
            part / part.sum(axis=0).clip(min=1) for part in np.split(counts, [_BUCKETS])
        )
        mean_freqs = ngram_freqs.sum(axis=1, keepdims=True) / max(len(languages), 1)
        ratios = np.divide(
            ngram_freqs, mean_freqs, out=np.ones_like(ngram_freqs), where=mean_freqs > 0
        )
        # N-grams of different orders that end at the same letter are highly correlated, so average their weights.
        weights = np.log((1 - _SMOOTHING) * ratios + _SMOOTHING) / _MAX_NGRAM_ORDER
        return cls(
            languages,
            np.log(list(label_counts.values())),
            weights,
            script_freqs >= _MIN_SCRIPT_SHARE,
        )

    def identify(
        self,
        docs: DataFrame,
        text_column: str = "text",
        switch_penalty: float = SWITCH_PENALTY,
    ) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``spans`` to every row, replacing any columns with these names.

        ``spans`` are the runs of words in one language, as code point offsets with an exclusive end; words in a
        script that no trained language uses are ``und``. ``lang_pred`` is the trained language with the most
        letters, with ties broken by training frequency. ``score`` is its fraction of the letters times its
        probability given those words. Texts that are null or have no letters get ``und``, 0 and no spans, as do
        all texts if the model has no languages. Texts are never truncated.
        """
        char_table = alphabet()
        block_bytes = _BYTES_PER_BATCH // (1 + len(self.languages) // 8)

        def predict_block(texts: pa.Array) -> pa.Array:
            return self._label(char_table.words(texts), len(texts), switch_penalty)

        @arrow_udf(_RESULT_SCHEMA)
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            # Viterbi takes one step per word of a block's longest text, so batch long texts together.
            for batch in batches:
                yield from map_by_length(batch, predict_block, block_bytes)

        default_result = struct(lit(UNDETERMINED), lit(0.0), array()).cast(
            _RESULT_SCHEMA
        )
        predictions = pack_row(
            docs,
            result=(
                predict(col(text_column).cast("string"))
                if self.languages
                else default_result
            ),
        )
        return unpack_row(
            predictions,
            **{name: col("result")[name] for name in ("lang_pred", "score", "spans")},
        )

    def word_scores(self, words: Words) -> np.ndarray:
        """Return a score matrix with one row per word and one column per language."""
        is_unknown_script = ~self.written_in.any(axis=1, keepdims=True)
        scores = (
            np.where(self.written_in | is_unknown_script, 0, _EXCLUDED_SCORE)
            .astype(np.float32)
            .take(words.script, axis=0)
        )
        offsets = sizes_to_offsets(words.length)
        for start, end in chunk_ranges(words.length, _LETTERS_PER_BATCH):
            ngrams = _ngram_buckets(
                words.letters[offsets[start] : offsets[end]], words.length[start:end]
            )
            letter_scores = sum(
                self.weights.take(buckets, axis=0) for buckets in ngrams
            )
            scores[start:end] += np.add.reduceat(
                letter_scores, offsets[start:end] - offsets[start]
            )
        return scores

    def _label(
        self, words: Words, n_texts: int, switch_penalty: float
    ) -> pa.StructArray:
        names = pa.array([*self.languages, UNDETERMINED])
        und_index = len(self.languages)
        is_text_start = np.diff(words.owner, prepend=-1) != 0
        scores = self.word_scores(words)
        scores[is_text_start] += self.priors
        labels = viterbi(
            scores, np.bincount(words.owner, minlength=n_texts), switch_penalty
        )
        labels[~self.written_in.any(axis=1)[words.script]] = und_index

        letter_counts = np.bincount(
            words.owner * len(names) + labels, words.length, n_texts * len(names)
        ).reshape(n_texts, -1)
        top_labels = letter_counts[:, :und_index].argmax(axis=1)
        totals = letter_counts.sum(axis=1)
        has_top_label = labels == top_labels[words.owner]
        logits = np.stack(
            [
                np.bincount(words.owner, column * has_top_label, n_texts)
                for column in scores.T
            ],
            axis=1,
        )
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        top_indices = np.arange(n_texts), top_labels
        confidence = (
            letter_counts[top_indices]
            / totals.clip(min=1)
            * odds[top_indices]
            / odds.sum(axis=1)
        )

        is_span_start = is_text_start | (labels != np.roll(labels, 1))
        span_ends = (words.start + words.length)[np.roll(is_span_start, -1)]
        spans = pa.StructArray.from_arrays(
            [words.start[is_span_start], span_ends, names.take(labels[is_span_start])],
            ["start", "end", "lang"],
        )
        span_offsets = sizes_to_offsets(
            np.bincount(words.owner[is_span_start], minlength=n_texts)
        )
        return pa.StructArray.from_arrays(
            [
                names.take(np.where(totals > 0, top_labels, und_index)),
                confidence,
                to_list_array(span_offsets, spans),
            ],
            ["lang_pred", "score", "spans"],
        )


def viterbi(
    scores: np.ndarray, lengths: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Decode a batch of concatenated sequences and return each row's state on the highest-scoring path.

    The sequences are decoded together in time-major layout, longest first, so each step is one contiguous slice.
    """
    active_counts = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
    step_starts = sizes_to_offsets(active_counts)
    steps = np.arange(len(scores)) - np.repeat(sizes_to_offsets(lengths)[:-1], lengths)
    positions = step_starts[steps] + np.repeat(
        np.argsort(np.argsort(-lengths)), lengths
    )
    trellis = np.empty(scores.shape[::-1], scores.dtype)
    trellis[:, positions] = scores.T

    transitions = list(
        zip(step_starts.tolist(), step_starts[1:].tolist(), active_counts[1:].tolist())
    )
    for prev_start, start, count in transitions:
        previous = trellis[:, prev_start : prev_start + count]
        trellis[:, start : start + count] += np.maximum(
            previous - previous.max(axis=0), -switch_penalty
        )

    states = trellis.argmax(axis=0)
    keeps_state = trellis >= trellis.max(axis=0) - switch_penalty
    columns = np.arange(len(states))
    for prev_start, start, count in reversed(transitions):
        next_states = states[start : start + count]
        previous = slice(prev_start, prev_start + count)
        np.copyto(
            states[previous],
            next_states,
            where=keeps_state[next_states, columns[previous]],
        )
    return states[positions]


def _ngram_buckets(letters: np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield, per order, the bucket of the n-gram ending at each letter. Word boundaries are marked, never crossed."""
    offsets = sizes_to_offsets(lengths)
    marked = letters << 2
    marked[offsets[:-1]] |= 1
    marked[offsets[1:] - 1] |= 2
    is_continuation = ~marked & 1
    hashes = np.zeros_like(marked)
    for order in range(_MAX_NGRAM_ORDER):
        prefix_hashes = np.roll(hashes ^ (hashes >> 15), 1) * is_continuation
        hashes = (prefix_hashes + marked + (order << 24)) * _GOLDEN_RATIO
        yield hashes >> (32 - _BUCKET_BITS)


def _count_features(
    batches: Iterator[pa.RecordBatch], languages: tuple[str, ...], char_table: Alphabet
) -> Iterator[pa.RecordBatch]:
    """Count a partition's features per language: n-grams by bucket, then letters by script (offset by ``_BUCKETS``)."""
    counts = defaultdict(lambda: np.zeros(_BUCKETS + NUM_SCRIPTS, np.int64))
    for batch in batches:
        for label in batch["label"].unique():
            lang_counts = counts[languages.index(label.as_py())]
            for texts in iter_blocks(
                batch["text"].filter(pc.equal(batch["label"], label)), BLOCK_BYTES // 8
            ):
                words = char_table.words(texts)
                lang_counts[_BUCKETS:] += np.bincount(
                    words.script, words.length, NUM_SCRIPTS
                ).astype(np.int64)
                for buckets in _ngram_buckets(words.letters, words.length):
                    lang_counts[:_BUCKETS] += np.bincount(buckets, minlength=_BUCKETS)
    for language, lang_counts in counts.items():
        features = np.flatnonzero(lang_counts)
        yield pa.record_batch(
            {
                "feature": features,
                "language": np.full(len(features), language),
                "count": lang_counts[features],
            }
        )
