"""Running outcome counts per breed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staywise.functions.animals import primary_breed
from staywise.plans.classification import build_breed_encoder
from staywise.sources.changelog import ChangeLog
from staywise.sources.outputs import Outputs
from staywise.sources.tables import OUTCOMES
from staywise.streaming.runner import run_available_now


def stream_breed_outcome_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update ``breed_counts`` from the outcome stream and return it with smoothed class rates.

    Each micro-batch upserts only the breeds whose counts changed. Rates depend on the priors, which change
    with every batch, so they are derived from the counts at read time.
    """
    output_path = Outputs(spark, output_dir).path("breed_counts")
    encoder = build_breed_encoder(label="outcome_type")
    outcomes = OUTCOMES.stream(spark, data_dir, files_per_batch)
    counts = encoder.count(outcomes.withColumn(encoder.key, primary_breed("breed")))
    table = ChangeLog(
        spark, f"{output_path}/table", counts.schema.toDDL(), [encoder.key]
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: table.upsert(batch_id, batch_df)
    )
    run_available_now(spark, writer, f"{output_path}/checkpoint")
    return encoder.from_counts(table.current()).table()
