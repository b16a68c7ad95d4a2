"""A literal map from 8-byte keys to ranks, with constant-time lookups from column expressions.

Spark scans map literals linearly, so this map is a perfect hash table stored in two constant arrays, built with hash
and displace (Pagh, 1999). XXH64 is injective on 8-byte inputs, so comparing hashes is equivalent to comparing keys.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from itertools import count

import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, shiftrightunsigned, zip_with

from staywise.llm.frames import let, session_constant

# Lookups return this offset plus the key's rank, so known keys sort by rank and ahead of all missing keys.
RANK_ZERO = -(1 << 63)

_SPARK_HASH_SEED = 42
_MAX_LOAD = 0.85


@dataclass(frozen=True)
class RankMap:
    """A perfect hash table where a hash's high bits select the displacement that maps its low bits to a slot.

    Each slot stores the hash XOR the lookup result. XORing it with the hash of any other key that maps to the same
    slot leaves high bits set.
    """

    displacements: list[int]
    slots: list[int]

    @classmethod
    def build(cls, ranks: Mapping[bytes, int], rank_limit: int) -> RankMap:
        """Build the table from ``ranks``, which must be below ``rank_limit``. Missing keys get that rank or higher."""
        ranks_by_hash = {
            xxhash.xxh64_intdigest(key, _SPARK_HASH_SEED): rank
            for key, rank in ranks.items()
        }
        size = 1 << max(int(len(ranks) / _MAX_LOAD), rank_limit).bit_length()
        shift, displacements = _find_displacements(ranks_by_hash, size)
        # Fill each empty slot with the smallest hash that maps to it and a sentinel rank that no key uses.
        slots = [slot ^ displacements[0] ^ rank_limit for slot in range(size)]
        for key_hash, rank in ranks_by_hash.items():
            slots[(key_hash ^ displacements[key_hash >> shift]) % size] = (
                key_hash ^ rank
            )
        return cls(displacements, [RANK_ZERO + slot for slot in slots])

    def bind(
        self,
        body: Callable[[Callable[[Column], Column]], Column],
        spark: SparkSession | None = None,
    ) -> Column:
        """Return ``body(lookup_rank)``, where ``lookup_rank`` maps a key's ``xxhash64`` to ``RANK_ZERO`` plus its rank.

        Use the column only with DataFrames from ``spark``, which defaults to the active session.
        """
        spark = spark or SparkSession.active()
        shift = 64 - (len(self.displacements) - 1).bit_length()
        mask = len(self.slots) - 1

        def with_tables(displacements: Column, slots: Column) -> Column:
            def lookup_rank(key_hash: Column) -> Column:
                slot = key_hash.bitwiseXOR(
                    displacements[shiftrightunsigned(key_hash, shift)]
                ).bitwiseAND(mask)
                return slots[slot].bitwiseXOR(key_hash)

            return body(lookup_rank)

        tables = session_constant(
            spark, [self.displacements, self.slots], "array<array<bigint>>"
        )
        return let(
            tables,
            lambda arrays: zip_with(array(arrays[0]), array(arrays[1]), with_tables)[0],
        )


def _find_displacements(hashes: Collection[int], size: int) -> tuple[int, list[int]]:
    """Return the bit shift that maps a hash to its bucket, and a collision-free displacement for each bucket."""
    shift = next(
        shift
        for shift in count(min(63, 67 - size.bit_length()), -1)
        if len({(key_hash >> shift, key_hash % size) for key_hash in hashes})
        == len(hashes)
    )
    buckets = defaultdict(list)
    for key_hash in hashes:
        buckets[key_hash >> shift].append(key_hash % size)
    displacements = [0] * (1 << 64 - shift)
    occupied = set()
    for bucket, base_slots in sorted(buckets.items(), key=lambda item: -len(item[1])):
        displacements[bucket] = next(
            d
            for d in range(size)
            if occupied.isdisjoint([slot ^ d for slot in base_slots])
        )
        occupied.update(slot ^ displacements[bucket] for slot in base_slots)
    return shift, displacements
