"""Jobs that ingest delivered CSV files. Invalid files and records are reported without failing the job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when

from staywise.plans.deliveries import INTAKE_FILES, OUTCOME_FILES, FileKind
from staywise.plans.stays import match_intakes
from staywise.session import parallel_map, run_concurrently
from staywise.sources.outputs import Outputs
from staywise.sources.tables import DATA_FILES


def ingest_outcome_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read every folder's ``outcomes.csv`` into the table ``outcomes_records``, all columns as text."""
    return _ingest(OUTCOME_FILES, spark, data_dir, output_dir).drop("file_id")


def ingest_intake_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each folder's latest intake file into ``intakes_records``, with no fallback to older files."""
    return _ingest(INTAKE_FILES, spark, data_dir, output_dir)


def folder_stay_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match outcomes to intakes within each valid folder and write ``folder_stays`` as CSV.

    Folders with a missing file or a missing required column are listed in ``rejected_folders``.
    """
    data_files = DATA_FILES.read(spark, data_dir)
    writer = Outputs(spark, output_dir)
    kinds = [OUTCOME_FILES, INTAKE_FILES]
    selected_files = dict(
        parallel_map(
            spark, lambda kind: (kind.name, kind.store_chosen(data_files)), kinds
        )
    )
    outcome_rejections, intake_rejections = (
        kind.rejections(data_files, selected_files[kind.name]) for kind in kinds
    )
    rejected_df = writer.write(
        "rejected_folders", outcome_rejections.union(intake_rejections)
    )

    def load_records(kind: FileKind) -> DataFrame:
        valid_files = selected_files[kind.name].join(rejected_df, "folder", "left_anti")
        return _write_records(writer, kind, kind.records_of_checked(valid_files))

    outcomes, intakes = parallel_map(spark, load_records, kinds)
    stays = match_intakes(
        outcomes.drop("file_id"),
        intakes.withColumnRenamed("record_no", "intake_record_no"),
        within=["folder"],
        outcome_id="record_no",
        intake_id="intake_record_no",
    )
    return writer.write_csv("folder_stays", stays)


def _ingest(
    kind: FileKind, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    data_files = DATA_FILES.read(spark, data_dir)
    writer = Outputs(spark, output_dir)
    records, _ = run_concurrently(
        spark,
        lambda: _write_records(writer, kind, kind.records(kind.choose(data_files))),
        lambda: writer.write(f"{kind.name}_rejected", kind.rejections(data_files)),
    )
    return records


def _write_records(writer: Outputs, kind: FileKind, records: DataFrame) -> DataFrame:
    """Write records in one pass, quarantining those with too many fields in a separate partition. Returns the rest."""
    status = when(isnull("overlong_record"), "accepted").otherwise("too_many_fields")
    written_df = writer.write(
        f"{kind.name}_records", records.withColumn("status", status), ["status"]
    )
    return written_df.filter("status = 'accepted'").drop("status", "overlong_record")
