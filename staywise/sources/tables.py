"""Batch and streaming readers for the four input tables.

A data folder contains ``outcomes.parquet``, ``intakes.parquet`` and, for the jobs that need them,
``arrivals.parquet`` and ``data_files.parquet``. Each can be a single file or a folder of files.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staywise import schema
from staywise.sources import files


@dataclass(frozen=True)
class Table:
    """An input table with its declared schema and its required and optional columns."""

    name: str
    ddl: str
    required: tuple[str, ...]
    optional: tuple[str, ...] = ()

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table, raising a descriptive error if it or any required column is missing."""
        return self.conform(spark.read.parquet(self._locate(spark, data_dir)))

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate required columns, cast to the declared types and add missing optional columns as nulls."""
        schema.require_columns(df, self.required, self.name)
        types = dict(field.split() for field in self.ddl.split(","))
        casts = {
            name: col(name).cast(types[name])
            for name, dtype in df.dtypes
            if types.get(name, dtype) != dtype
        }
        return schema.with_optional_columns(
            df.withColumns(casts) if casts else df, self.optional
        )

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table's files as a stream using the declared schema."""
        reader = spark.readStream.schema(self.ddl)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source requires a folder or a glob, so use a glob to also support a single file.
        return reader.parquet(
            self._locate(spark, data_dir).removesuffix("parquet") + "{parquet}"
        )

    def _locate(self, spark: SparkSession, data_dir: str) -> str:
        path = f"{data_dir}/{self.name}.parquet"
        if not files.exists(spark, path):
            raise FileNotFoundError(f"input table {self.name} not found at {path}")
        return files.escape_glob(path)


def string_fields_ddl(columns: tuple[str, ...]) -> str:
    """Return a DDL schema that declares all ``columns`` as strings."""
    return ", ".join(f"{name} string" for name in columns)


OUTCOMES = Table(
    "outcomes",
    f"outcome_row bigint, {string_fields_ddl(schema.OUTCOME_COLUMNS)}, received_at timestamp_ntz",
    required=("outcome_row", *schema.REQUIRED_OUTCOME_COLUMNS),
    optional=schema.OUTCOME_COLUMNS,
)
INTAKES = Table(
    "intakes",
    f"intake_row bigint, {string_fields_ddl(schema.INTAKE_COLUMNS)}, received_at timestamp_ntz",
    required=("intake_row", *schema.REQUIRED_INTAKE_COLUMNS),
    optional=schema.OPTIONAL_INTAKE_COLUMNS,
)
ARRIVALS = Table(
    "arrivals",
    f"arrival_id bigint, {string_fields_ddl(schema.ARRIVAL_COLUMNS)}, received_at timestamp_ntz",
    required=("arrival_id", *schema.ARRIVAL_COLUMNS),
)
DATA_FILES = Table(
    "data_files",
    "file_id bigint, folder string, file_name string, modified_at timestamp_ntz, file_text string",
    required=("file_id", "folder", "file_name", "modified_at", "file_text"),
)


def read_history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read and validate the outcomes and intakes tables."""
    return OUTCOMES.read(spark, data_dir), INTAKES.read(spark, data_dir)


def read_model_history(
    spark: SparkSession, data_dir: str, *extra_required: str
) -> tuple[DataFrame, DataFrame]:
    """Like :func:`read_history`, but require the model inputs so classifiers never train on null-filled columns."""
    outcomes = replace(
        OUTCOMES,
        required=(*OUTCOMES.required, *schema.MODEL_OUTCOME_COLUMNS, *extra_required),
    )
    return outcomes.read(spark, data_dir), INTAKES.read(spark, data_dir)
