"""Incremental updates to the stay table from the intake and outcome streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from staywise.plans.stay_table import MATCH_COLUMNS, StayTable
from staywise.sources.outputs import Outputs
from staywise.sources.tables import INTAKES, OUTCOMES
from staywise.streaming.runner import run_available_now


def stream_stay_enrichment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Write each incoming outcome to ``live_stays`` and update its match if a better-matching intake arrives later.

    An animal's history is unbounded, so it is stored in tables rather than in per-key streaming state, where
    a hot key would have to fit in a single task.
    """
    output_path = Outputs(spark, output_dir).path("live_stays")
    outcomes = OUTCOMES.stream(spark, data_dir, files_per_batch)
    intakes = INTAKES.stream(spark, data_dir, files_per_batch)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_outcomes, new_intakes = (
            batch_df.filter(isnotnull(id_column))
            for id_column in ("outcome_row", "intake_row")
        )
        StayTable(batch_df.sparkSession, output_path).apply(
            batch_id, new_outcomes, new_intakes
        )

    records = outcomes.unionByName(intakes, allowMissingColumns=True)
    run_available_now(
        spark,
        records.writeStream.foreachBatch(process_batch),
        f"{output_path}/checkpoint",
    )
    return (
        StayTable(spark, output_path)
        .current()
        .select("outcome_row", "animal_id", *MATCH_COLUMNS)
    )
