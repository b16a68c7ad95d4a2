"""Test lookups in the literal rank map against its source dictionary."""

from random import Random

import pytest
from pyspark.sql.functions import xxhash64

from staywise.llm.rank_map import RANK_ZERO, RankMap
from staywise.sources.scratch import local_table


@pytest.mark.parametrize(
    ("n_keys", "rank_limit"), [(0, 1), (1, 1), (3, 256), (3_400, 300)]
)
def test_known_keys_return_their_ranks_and_missing_keys_sort_last(
    spark, n_keys, rank_limit
):
    rng = Random(n_keys)
    keys = [number.to_bytes(8) for number in rng.sample(range(20_000), 10_000)]
    ranks = {key: rng.randrange(rank_limit) for key in keys[:n_keys]}
    rank_col = RankMap.build(ranks, rank_limit).bind(
        lambda lookup: lookup(xxhash64("key"))
    )
    rows = (
        local_table(spark, zip(keys), "key binary")
        .repartition(1)
        .select("key", rank_col)
        .collect()
    )
    assert {
        bytes(key): value - RANK_ZERO
        for key, value in rows
        if value < RANK_ZERO + rank_limit
    } == ranks
