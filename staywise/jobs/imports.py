"""Import raw files into a data directory as the Parquet tables that all other jobs read."""

from __future__ import annotations

from pyspark.sql import SparkSession

from staywise.session import parallel_map
from staywise.sources import csv_files
from staywise.sources.outputs import Outputs


def import_exports(
    spark: SparkSession, outcome_pattern: str, intake_pattern: str, data_dir: str
) -> None:
    """Write the outcomes and intakes tables from CSV exports, validating both before writing either.

    Records with more fields than their header are quarantined in the ``set_aside`` table.
    """
    outcomes = csv_files.read_outcome_csv(spark, outcome_pattern)
    intakes = csv_files.read_intake_csv(spark, intake_pattern)
    tables = {
        "outcomes.parquet": outcomes.records,
        "intakes.parquet": intakes.records,
        "set_aside.parquet": outcomes.set_aside.union(intakes.set_aside),
    }
    parallel_map(
        spark, lambda name: Outputs(spark, data_dir).write(name, tables[name]), tables
    )


def import_deliveries(spark: SparkSession, root: str, data_dir: str) -> None:
    """Write the ``data_files`` table from the folders under ``root``."""
    Outputs(spark, data_dir).write(
        "data_files.parquet", csv_files.read_delivery_folders(spark, root)
    )
