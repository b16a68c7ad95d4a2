"""Jobs that build and refresh the stay table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staywise.plans.stay_table import MATCH_COLUMNS, StayTable
from staywise.plans.stays import enrich_outcomes
from staywise.sources.outputs import Outputs
from staywise.sources.tables import read_history

FIRST_LOAD_BEFORE = "2024-01-01 00:00:00"


def stay_enrichment_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``enriched_stays``: each outcome with the animal's most recent prior intake and its length of stay."""
    return Outputs(spark, output_dir).write(
        "enriched_stays", enrich_outcomes(*read_history(spark, data_dir))
    )


def stay_table_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load_before: str = FIRST_LOAD_BEFORE,
) -> DataFrame:
    """Incrementally refresh ``stay_table`` with the records received since its last load.

    If the table does not exist, it is initialized with the records received before ``first_load_before``.
    Returns each outcome's intake match and whether the refresh inserted it, updated it for a late-arriving
    intake, or left it unchanged.
    """
    outcomes, intakes = read_history(spark, data_dir)
    table = StayTable(spark, Outputs(spark, output_dir).path("stay_table"))
    if table.stays.last_batch() < 0:
        table.load_received(outcomes, intakes, before=first_load_before)
    table.load_received(outcomes, intakes)
    return table.current().select("outcome_row", *MATCH_COLUMNS, "change_kind")
