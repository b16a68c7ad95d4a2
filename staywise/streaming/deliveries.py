"""Incremental ingestion of downloaded files into the intake table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit, size

from staywise.operators.lookup import LookupTable
from staywise.plans.deliveries import FILE_METADATA_COLUMNS, INTAKE_FILES
from staywise.schema import INTAKE_COLUMNS
from staywise.sources.changelog import BATCH, SNAPSHOT_INTERVAL, ChangeLog
from staywise.sources.outputs import Outputs
from staywise.sources.tables import DATA_FILES, string_fields_ddl
from staywise.streaming.runner import run_available_now

_FILE_SCHEMA = "folder string, file_id bigint, file_name string, modified_at timestamp_ntz, missing_columns array<string>"
_RECORD_SCHEMA = f"folder string, record_no bigint, file_id bigint, {string_fields_ddl(INTAKE_COLUMNS)}, overlong_record string"


class IntakeDownloads:
    """Tracks the latest download per folder and stores the records of current and superseded downloads.

    Replacing a folder's records updates a single metadata row, after the new records have been written. Records from
    superseded downloads are dropped from the next snapshot.
    """

    def __init__(
        self, spark: SparkSession, path: str, snapshot_every: int = SNAPSHOT_INTERVAL
    ) -> None:
        def open_changelog(name: str, ddl: str, *key_columns: str) -> ChangeLog:
            return ChangeLog(
                spark, f"{path}/{name}", ddl, key_columns, snapshot_every=snapshot_every
            )

        self._files = open_changelog("files", _FILE_SCHEMA, "folder")
        self._records = open_changelog(
            "records", _RECORD_SCHEMA, "file_id", "record_no"
        )

    def apply(self, batch_id: int, data_files: DataFrame) -> None:
        """Ingest each folder's latest file in ``data_files`` if it is newer than those already ingested."""
        ingested_files = self._files.versions(before=batch_id).select(
            *FILE_METADATA_COLUMNS, lit(False).alias("_is_new")
        )

        def select_newer_files(files: DataFrame) -> DataFrame:
            candidates = files.withColumn("_is_new", lit(True)).unionByName(
                ingested_files, allowMissingColumns=True
            )
            return INTAKE_FILES.choose(candidates).filter("_is_new")

        def drop_superseded_records(records: DataFrame) -> DataFrame:
            """Drop records superseded by earlier batches. Those this batch supersedes must stay until it commits."""
            retained_file_ids = (
                INTAKE_FILES.choose(ingested_files)
                .select("file_id")
                .union(select_newer_files(data_files).select("file_id"))
            )
            return records.join(retained_file_ids, "file_id", "left_semi")

        self._records.upsert(
            batch_id,
            INTAKE_FILES.records(select_newer_files(data_files)),
            still_needed=drop_superseded_records,
        )
        checked_files = select_newer_files(INTAKE_FILES.check_headers(data_files))
        self._files.upsert(
            batch_id, checked_files.select(*FILE_METADATA_COLUMNS, "missing_columns")
        )

    def records(self) -> DataFrame:
        """Return the valid records from each folder's latest download."""
        latest_files = LookupTable.build(
            self._files.current().select("file_id"), ["file_id"]
        )
        valid_records = (
            self._records.versions()
            .filter(isnull("overlong_record"))
            .drop("overlong_record", BATCH)
        )
        return latest_files.join(valid_records, "inner").select(*valid_records.columns)

    def invalid_files(self) -> DataFrame:
        """Return the latest downloads that are missing required columns, which leaves their folders without records."""
        return self._files.current().filter(size("missing_columns") > 0)


def stream_intake_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sync ``live_intakes`` with each folder's latest download and report files with missing columns."""
    outputs = Outputs(spark, output_dir)
    output_path = outputs.path("live_intakes")

    def process_batch(data_files: DataFrame, batch_id: int) -> None:
        IntakeDownloads(data_files.sparkSession, output_path).apply(
            batch_id, data_files
        )

    file_stream = DATA_FILES.stream(spark, data_dir, files_per_batch)
    run_available_now(
        spark,
        file_stream.writeStream.foreachBatch(process_batch),
        f"{output_path}/checkpoint",
    )
    downloads = IntakeDownloads(spark, output_path)
    outputs.write("live_intakes/invalid_files", downloads.invalid_files())
    return downloads.records()
