"""Near-duplicate document detection using 64-bit SimHash fingerprints (Charikar, 2002) of word shingles.

Identical fingerprints are aggregated before the trie join, so a group of exact duplicates adds only one join key
regardless of its size. The search runs on fingerprints alone, without the document text.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, lit
from xxhash import xxh64_intdigest

from staywise.llm.components import connected_components
from staywise.llm.frames import document_key, lookup, pack_row, unpack_row
from staywise.llm.trie_join import KEY_BITS, find_spanning_edges
from staywise.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_SHINGLES_PER_BATCH = np.iinfo(np.uint16).max


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes, counting repeats.

    Words are split on ASCII whitespace and only A-Z are lowercased. A text with too few words forms a single
    shingle, and a text that is null or has no words gets 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(value.as_py() or b"", shingle_words)
                for value in texts
            ],
            pa.int64(),
        )

    return simhash_udf(text.cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and ``fingerprint``, with the ``component_id`` and ``component_size`` of its group.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component is a group,
    identified by its smallest id. Texts without words form one group. ``component_id`` is null only if every id in
    the group is null. Duplicate rows are all returned and counted, and other columns are ignored.
    """
    groups = _assign_groups(docs, shingle_words, max_distance, id_column, text_column)
    return groups.select(
        col("id").alias(id_column), "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row from each of the :func:`near_duplicate_groups`, choosing the smallest id."""
    groups = _assign_groups(
        docs, shingle_words, max_distance, id_column, text_column
    ).filter(col("component_size") > 1)
    is_canonical = col("id").eqNullSafe(col("component_id"))
    members = lookup(
        groups.select("key", "root", is_canonical.alias("leads")).distinct(), "key"
    ).hinted
    packed = pack_row(docs, key=document_key(id_column, text_column))
    row_number = F.row_number().over(Window.partitionBy("root").orderBy("key"))
    canonical = (
        packed.join(members.filter("leads"), "key")
        .withColumn("place", row_number)
        .filter(col("place") == 1)
    )
    return unpack_row(
        packed.join(members, "key", "left_anti")
        .select("row")
        .union(canonical.select("row"))
    )


def _assign_groups(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    fingerprinted = docs.select(
        col(id_column).alias("id"),
        document_key(id_column, text_column).alias("key"),
        fingerprint(col(text_column), shingle_words).alias("fingerprint"),
    )
    rows = materialize(fingerprinted, "fingerprints")
    distinct = materialize(
        rows.groupBy("fingerprint").agg(
            F.min("id").alias("id"), count("*").alias("rows")
        ),
        "keys",
    )
    roots = connected_components(
        find_spanning_edges(
            distinct.select(col("fingerprint").alias("key")), max_distance
        )
    )

    joined = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    duplicates = joined.filter(col("root").isNotNull() | (col("rows") > 1))
    members = materialize(
        duplicates.withColumn("root", coalesce("root", "fingerprint")), "members"
    )
    group_stats = members.groupBy("root").agg(
        F.min("id").alias("component_id"), F.sum("rows").alias("component_size")
    )
    assignments = members.select("fingerprint", "root").join(
        lookup(group_stats, "root").hinted, "root"
    )
    return (
        lookup(assignments, "fingerprint")
        .join(rows)
        .withColumns(
            {
                "component_id": coalesce("component_id", "id"),
                "component_size": coalesce("component_size", lit(1)),
            }
        )
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(KEY_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, KEY_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])
