"""Check the as-of join and the lookup join against brute-force results, with and without key skew."""

from dataclasses import replace
from datetime import UTC, datetime
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    spark_partition_id,
    timestamp_add,
    timestamp_micros,
)

from staywise.operators.asof import asof_join
from staywise.operators.lookup import MAX_BROADCAST_BYTES, LookupTable
from staywise.operators.skew import SLICE, compute_range_slices
from staywise.plans.stays import enrich_outcomes, merge_animals, merged_outcomes
from staywise.schema import with_optional_columns
from staywise.sources.scratch import local_table
from staywise.sources.tables import INTAKES, OUTCOMES, read_history
from tests.support import assert_same_rows, get_query_plan


def generate_skewed_events(seed, num_rows):
    """Generate (id, key, time) rows with a hot key, frequent null keys, a hot timestamp and many ties."""
    rng = Random(seed)
    keys = ["hot"] * 20 + [None] * 10 + [f"key{i}" for i in range(30)]
    timestamps = [50] * 40 + [None] * 5 + list(range(100))
    return [
        (row_id, rng.choice(keys), rng.choice(timestamps)) for row_id in range(num_rows)
    ]


def join(left_df, right_df, **kwargs):
    return asof_join(
        left_df,
        right_df,
        ["k"],
        left_time="lt",
        right_time="rt",
        left_id="l",
        right_id="r",
        **kwargs,
    )


@pytest.mark.parametrize("task_rows", [100_000, 40])
@pytest.mark.parametrize("right_rows", [600, 12, 0])
def test_asof_join_matches_latest_row_at_or_before_left_time(
    spark, task_rows, right_rows
):
    left = generate_skewed_events(1, 600)
    right = generate_skewed_events(2, right_rows)
    expected = []
    for left_id, key, left_time in left:
        candidates = [
            (t, r)
            for r, k, t in right
            if None not in (key, left_time, t) and k == key and t <= left_time
        ]
        expected.append(
            (left_id, key, left_time, *reversed(max(candidates, default=(None, None))))
        )
    joined_df = join(
        local_table(spark, left, "l bigint, k string, lt int"),
        local_table(spark, right, "r bigint, k string, rt int"),
        task_rows=task_rows,
    )
    assert_same_rows(joined_df, expected)


def test_slices_preserve_microsecond_precision_across_dst_transition(spark):
    start = int(datetime(2023, 11, 5, 5, tzinfo=UTC).timestamp())
    df = spark.range(900).select(
        "id",
        get(lit(['quote"', "back\\slash", "é"]), col("id") % 3).alias("k"),
        timestamp_micros(start * 10**6 + col("id") * 8_000_001).alias("t"),
    )
    joined_df = join(
        df.toDF("l", "k", "lt"),
        df.toDF("r", "k", "rt").filter("r % 2 = 0"),
        task_rows=40,
    )
    expected = [(i, i if i % 2 == 0 else i - 3 if i >= 3 else None) for i in range(900)]
    assert_same_rows(joined_df.select("l", "r"), expected)


def test_range_slices_are_balanced_with_bounded_overlap(spark):
    df = spark.range(200_000)
    is_anchor = col("id") % 2 == 0
    slices = compute_range_slices([df], ["id"], 200_000, is_anchor=is_anchor)
    assert (
        slices.number(df).groupBy(SLICE).count().agg(F.max("count")).first()[0]
        < 200_000 / 20
    )
    assert 100_000 < slices.overlap(df.filter(is_anchor)).count() < 125_000


def test_asof_join_distributes_rows_with_same_key_and_time_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    left_df = session.range(4000).select(
        col("id").alias("l"), lit("hot").alias("k"), lit(1).alias("lt")
    )
    joined_df = join(
        left_df, left_df.toDF("r", "k", "rt").filter("r < 100"), task_rows=500
    )
    partition_counts = joined_df.groupBy(spark_partition_id(), "r").count().collect()
    assert {row.r for row in partition_counts} == {99}
    assert max(row["count"] for row in partition_counts) < 2400


def test_asof_join_rejects_conflicting_column_names(spark):
    left_df = local_table(spark, [], "l bigint, k string, lt int, note string")
    with pytest.raises(ValueError, match="note"):
        join(left_df, left_df.toDF("r", "k", "rt", "note"))


def test_hot_key_exceeding_task_row_limit_is_joined_in_slices(spark):
    def make_minutely_events(id_col, start):
        event_time = timestamp_add(
            "minute", "id", lit(start).cast("timestamp_ntz")
        ).cast("string")
        return (
            spark.range(90_000)
            .select("id", lit("X0"), event_time)
            .toDF(id_col, "animal_id", "datetime")
        )

    outcomes_df, intakes_df = (
        with_optional_columns(
            make_minutely_events(id_col, start), (*table.required, *table.optional)
        )
        for table, id_col, start in [
            (OUTCOMES, "outcome_row", "2023-03-01 00:00:30"),
            (INTAKES, "intake_row", "2023-03-01 00:00:00"),
        ]
    )
    stays_df = enrich_outcomes(outcomes_df, intakes_df)
    assert SLICE in get_query_plan(stays_df)
    assert stays_df.selectExpr(
        "count(*)", "count_if(intake_row = outcome_row)"
    ).first() == (90_000, 90_000)
    assert merge_animals(outcomes_df, intakes_df).select(
        "outcome_row", "intake_row"
    ).collect() == [(89_999, 89_999)]


def test_merged_outcomes_matches_merge_animals(spark, data_dir):
    history = read_history(spark, data_dir)
    outcomes_df = merged_outcomes(*history)
    assert_same_rows(outcomes_df, merge_animals(*history).select(outcomes_df.columns))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_broadcast_shuffle_and_salted_lookup_joins_return_same_rows(spark, how):
    facts = generate_skewed_events(3, 500)
    names = {"hot": "often", "key1": "seldom", "absent": "never"}
    small = LookupTable.build(
        local_table(spark, names.items(), "k string, name string"), ["k"]
    )
    large = replace(small, size=MAX_BROADCAST_BYTES + 1)
    facts_df = local_table(spark, facts, "id bigint, k string, t int")
    expected = [
        (k, row_id, t, names.get(k))
        for row_id, k, t in facts
        if how == "left" or k in names
    ]

    assert 0 < small.size < 1000
    assert "_salt" in get_query_plan(large.join(facts_df, how, task_rows=40))
    for joined_df in (
        small.join(facts_df, how),
        large.join(facts_df, how),
        large.join(facts_df, how, task_rows=40),
    ):
        assert_same_rows(joined_df, expected)
