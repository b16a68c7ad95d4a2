"""An exact edit distance self-join based on Pass-Join (Li, Deng, Wang and Feng, 2011), using DataFrame functions.

Each line is split into ``d + 1`` segments. Any line within ``d`` edits contains one of them unchanged: for some
``i``, segment ``i`` with at most ``i`` edits before it. Segments are therefore indexed by length class, position and
content, and each line probes only the few substrings that could match a segment of a line of similar length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    floor,
    greatest,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from staywise.llm.edit_distance import (
    bounded_distance,
    to_fixed_width,
    fixed_width_substring,
)
from staywise.llm.frames import lookup, index_range
from staywise.sources.scratch import materialize

# To limit skew, larger index buckets are salted into splits of about this many lines and spread across tasks.
BUCKET_LINES = 256

# Lengths with the same leading bits form a class and use the same segment boundaries, so that they share probes.
_CLASS_BITS = 4
# One edit removes at most two character bigrams and adds at most two.
_PAIRS_PER_EDIT = 4


def allowed_edits(length: Column, max_distance: int, full_length: int) -> Column:
    """Return the edit threshold: ``max_distance``, scaled proportionally and rounded down below ``full_length``."""
    return when(length >= full_length, max_distance).otherwise(
        floor(length * max_distance / max(full_length, 1))
    )


def with_blocking_keys(lines: DataFrame, max_distance: int) -> DataFrame:
    """Add the ``length``, index keys (``segments``) and additional probe keys (``probes``) of each ``line``.

    Probing with both sets of keys finds every line within ``max_distance``. Length classes are wide enough that
    matches fall in the line's own class or at most one other, so the keys are a fixed list of expressions that Spark
    can compile.
    """
    length = col("length")
    own_class = col("own_class")
    other_class = col("other_class")
    lower, current, upper = (
        _length_class(length + sign * max_distance, max_distance) for sign in (-1, 0, 1)
    )
    with_classes = lines.withColumn("length", F.length("line")).withColumns(
        {
            "own_class": current,
            "other_class": when(lower != current, lower).when(upper != current, upper),
        }
    )
    unshifted = [(index, 0) for index in range(max_distance + 1)]
    shifted = [
        (index, shift)
        for index in range(max_distance)
        for shift in range(-index, index + 1)
        if shift
    ]

    def build_keys(min_length: Column, segments: list[tuple[int, int]]) -> Column:
        return array(
            *(_segment_key(min_length, *segment, max_distance) for segment in segments)
        ).cast("array<long>")

    other_keys = when(
        other_class.isNotNull(), build_keys(other_class, unshifted + shifted)
    ).otherwise(array())
    keyed = with_classes.withColumns(
        {
            "segments": build_keys(own_class, unshifted),
            "probes": concat(build_keys(own_class, shifted), other_keys),
        }
    )
    return keyed.drop("own_class", "other_class")


def find_candidate_ids(lines: DataFrame) -> DataFrame:
    """Return the ``id`` of each ``id, segments, probes`` row with a blocking key match to another row, in linear time.

    Only these candidates need their text fetched for the join.
    """
    segments, probes = (
        lines.select("id", explode(column).alias("key"))
        for column in ("segments", "probes")
    )
    duplicate_keys = lookup(
        segments.groupBy("key").count().filter(col("count") > 1).select("key"), "key"
    ).hinted
    duplicate_key_ids = (
        segments.union(probes).join(duplicate_keys, "key", "left_semi").select("id")
    )
    singletons = segments.join(duplicate_keys, "key", "left_anti").withColumnRenamed(
        "id", "found"
    )
    matches = probes.join(singletons.hint("shuffle_hash"), "key").filter(
        col("id") != col("found")
    )
    return duplicate_key_ids.union(
        matches.select(explode(array("id", "found")))
    ).distinct()


@dataclass(frozen=True)
class SegmentIndex:
    """An inverted index of line segments, with the probes that hit a bucket containing an earlier line."""

    max_distance: int
    full_length: int
    texts: DataFrame
    segments: DataFrame
    probes: DataFrame

    @classmethod
    def build(
        cls, lines: DataFrame, max_distance: int, full_length: int = 0
    ) -> SegmentIndex:
        """Index rows with a non-null ``line`` and a unique ``place`` of any sortable type; smaller means earlier.

        Two lines match if their edit distance is within the :func:`allowed_edits` of the longer one.
        """
        numbered = with_blocking_keys(lines, max_distance).withColumn(
            "number", monotonically_increasing_id()
        )
        texts = materialize(numbered, "indexed-lines")
        with_signatures = texts.join(_bigram_parities(texts), "number")
        entry = struct("place", "length", "parities").alias("entry")
        line_keys = materialize(
            with_signatures.select(entry, "segments", "probes"), "line-keys"
        )
        segments = line_keys.select(
            col("entry").alias("found"), explode("segments").alias("key")
        )
        bucket_stats = segments.groupBy("key").agg(
            F.min("found").alias("first"), count("*").alias("lines")
        )
        buckets = materialize(bucket_stats, "buckets")
        probes = line_keys.select(
            "entry", explode(concat("segments", "probes")).alias("key")
        ).join(buckets, "key")
        candidate_probes = materialize(
            probes.filter(col("first.place") < col("entry.place")), "probes"
        )

        skewed_buckets = lookup(
            buckets.filter(col("lines") > BUCKET_LINES).select("key", "lines"), "key"
        )
        salt = coalesce(pmod(xxhash64("found.place"), _bucket_split_count()), lit(0))
        salted_segments = skewed_buckets.join(segments).select(
            "key", salt.alias("part"), "found"
        )
        return cls(
            max_distance,
            full_length,
            texts.select("place", "line"),
            salted_segments,
            candidate_probes,
        )

    def all_pairs(self) -> DataFrame:
        """Return each matching pair of lines once, as ``place, earlier, distance``."""
        return self._verify(self._search(self.probes))

    def earlier_matches(self) -> DataFrame:
        """Return one earlier match for each line that has any, as ``place, earlier, distance``.

        Lines are first compared with the earliest line of each bucket, which resolves large groups of near-duplicates
        in linear time. Only the lines still unmatched are compared with their entire buckets.
        """
        matched = lookup(
            self._verify(self.probes.withColumnRenamed("first", "found")), "place"
        )
        non_singleton_probes = self.probes.filter(col("lines") > 1)
        unmatched = non_singleton_probes.join(
            matched.hinted, col("entry.place") == col("place"), "left_anti"
        )
        pairs = matched.table.unionByName(self._verify(self._search(unmatched)))
        return (
            pairs.groupBy("place")
            .agg(F.min(struct("earlier", "distance")).alias("one"))
            .select("place", "one.*")
        )

    def _search(self, probes: DataFrame) -> DataFrame:
        salted_probes = probes.select(
            "key", explode(index_range(_bucket_split_count())).alias("part"), "entry"
        )
        return salted_probes.join(self.segments, ["key", "part"])

    def _verify(self, candidates: DataFrame) -> DataFrame:
        """Verify candidate ``entry, found`` pairs by edit distance. Cheap bounds prune most before texts are joined."""
        probe_entry = col("entry")
        index_entry = col("found")
        prefiltered = candidates.filter(
            (F.abs(probe_entry["length"] - index_entry["length"]) <= self.max_distance)
            & (
                bit_count(probe_entry["parities"].bitwiseXOR(index_entry["parities"]))
                <= _PAIRS_PER_EDIT * self.max_distance
            )
            & (index_entry["place"] < probe_entry["place"])
        )
        pairs = prefiltered.select(
            probe_entry["place"].alias("place"), index_entry["place"].alias("earlier")
        ).distinct()
        with_texts = pairs.join(self.texts, "place").join(
            self.texts.toDF("earlier", "earlier_line"), "earlier"
        )
        distance = bounded_distance(col("line"), col("earlier_line"), self.max_distance)
        max_length = greatest(F.length("line"), F.length("earlier_line"))
        threshold = allowed_edits(max_length, self.max_distance, self.full_length)
        valid_distances = F.filter(array(distance), lambda value: value <= threshold)
        return with_texts.select(
            "place", "earlier", explode(valid_distances).alias("distance")
        )


def _bucket_split_count() -> Column:
    """Return the number of salted splits for a bucket, based on its ``lines`` count."""
    return ceil(col("lines") / BUCKET_LINES)


def _length_class(length: Column, max_distance: int) -> Column:
    """Return the minimum length with the same leading bits. A class spans at least twice ``max_distance``."""
    low_bits = greatest(
        floor(log2(length)) + 1 - _CLASS_BITS, lit((2 * max_distance - 1).bit_length())
    )
    class_width = call_function("shiftleft", lit(1), low_bits.cast("int"))
    return length - length % class_width


def _segment_key(
    min_length: Column, index: int, shift: int, max_distance: int
) -> Column:
    """Hash the substring at a length class's segment position. The last segment is aligned to the end of the line."""
    line = col("line")
    length = col("length")
    width = (min_length / (max_distance + 1)).cast("int")
    segment_length = (
        width if index < max_distance else min_length - max_distance * width
    )
    start = (
        index * width + shift if index < max_distance else length - segment_length
    ) + 1
    # Slicing bytes avoids a scan and is equivalent to slicing characters for ASCII-only lines.
    byte_slice, char_slice = (
        substring(text, start, segment_length).cast("binary")
        for text in (line.cast("binary"), line)
    )
    content = when(octet_length(line) == length, byte_slice).otherwise(char_slice)
    return xxhash64(min_length, lit(index), content)


def _bigram_parities(lines: DataFrame) -> DataFrame:
    """Compute a 64-bit signature per line ``number``, where each character bigram toggles the bit it hashes to."""
    encoded = lines.select(
        "number", "length", to_fixed_width(col("line")).alias("wide")
    )
    bigrams = encoded.withColumn("at", explode_outer(index_range(col("length") - 1)))
    bit = call_function(
        "shiftleft",
        lit(1).cast("long"),
        F.hash(fixed_width_substring(col("wide"), col("at"), 2)),
    )
    return bigrams.groupBy("number").agg(bit_xor(bit).alias("parities"))
