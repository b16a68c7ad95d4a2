"""Select, validate and parse the CSV files delivered by sites. Each folder holds one dataset."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    bool_or,
    col,
    count_if,
    desc,
    isnull,
    lit,
    size,
    transform,
    when,
)

from staywise import schema
from staywise.functions.text import normalise_header
from staywise.operators.ranking import first_per_group
from staywise.sources import csv_text
from staywise.sources.scratch import materialize

OUTCOME_FILE_NAME = "outcomes.csv"
INTAKE_FILE_PREFIX = "intakes"
INTAKE_FILE_SUFFIX = ".csv"
FILE_METADATA_COLUMNS = ("folder", "file_id", "file_name", "modified_at")


def is_outcome_file() -> Column:
    """Return a predicate matching outcome files in ``data_files``."""
    return col("file_name") == OUTCOME_FILE_NAME


def is_intake_file() -> Column:
    """Return a predicate matching intake files in ``data_files``, including older versions."""
    name = col("file_name")
    return name.startswith(INTAKE_FILE_PREFIX) & name.endswith(INTAKE_FILE_SUFFIX)


def latest_file_per_folder(files: DataFrame) -> DataFrame:
    """Return the latest file in each folder, breaking ties by ascending file name.

    Each task drops older files before the shuffle if it has a newer one from the same folder.
    """
    return first_per_group(files, ["folder"], [desc("modified_at"), "file_name"])


@dataclass(frozen=True)
class FileKind:
    """A kind of input file, defined by a predicate on ``data_files`` and an expected schema."""

    name: str
    is_of_kind: Callable[[], Column]
    columns: Mapping[str, str]
    required: tuple[str, ...]
    has_free_spelling: bool
    has_versions: bool

    def among(self, data_files: DataFrame) -> DataFrame:
        """Filter to files of this kind, including older versions."""
        return data_files.filter(self.is_of_kind())

    def choose(self, files: DataFrame) -> DataFrame:
        """Select each folder's file of this kind, taking the latest if the kind is versioned."""
        return (
            latest_file_per_folder(self.among(files))
            if self.has_versions
            else self.among(files)
        )

    def check_headers(self, files: DataFrame) -> DataFrame:
        """Add ``kind``, ``column_names``, ``missing_columns`` and ``is_valid``, parsing only the header rows."""
        column_names = csv_text.header_names("file_text")
        if self.has_free_spelling:
            column_names = transform(column_names, normalise_header)
        return (
            files.withColumns({"kind": lit(self.name), "column_names": column_names})
            .withColumn(
                "missing_columns",
                array_except(lit(list(self.required)), "column_names"),
            )
            .withColumn("is_valid", size("missing_columns") == 0)
        )

    def records(self, files: DataFrame) -> DataFrame:
        """Parse the files with valid headers, flagging overlong records in ``overlong_record``."""
        return self.records_of_checked(self.check_headers(files))

    def records_of_checked(self, checked_files: DataFrame) -> DataFrame:
        """Parse records as in :meth:`records`, given the output of :meth:`check_headers`."""
        valid_files = checked_files.filter("is_valid")
        parsed = csv_text.parse_records(
            valid_files,
            ["folder", "file_id"],
            "file_text",
            "column_names",
            self.columns,
        )
        return parsed.select(
            "folder", "record_no", "file_id", *self.columns.values(), "overlong_record"
        )

    def store_chosen(self, data_files: DataFrame) -> DataFrame:
        """Materialize the selected files with their header checks so the source contents are scanned only once."""
        return materialize(
            self.check_headers(self.choose(data_files)), f"{self.name}-files"
        )

    def rejections(
        self, data_files: DataFrame, selected_files: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per folder whose file of this kind is missing or lacks required columns.

        Pass the result of :meth:`store_chosen` as ``selected_files`` to avoid reading file contents.
        """
        # Validate headers before selecting files to keep file contents out of the shuffle.
        checked_files = (
            self.choose(self.check_headers(data_files))
            if selected_files is None
            else selected_files
        )
        reason = when(isnull("file_name"), "missing_file").otherwise("missing_columns")
        return (
            data_files.select("folder")
            .distinct()
            .join(
                checked_files.select(
                    "folder", "file_name", "missing_columns", "is_valid"
                ),
                "folder",
                "left",
            )
            .filter("is_valid IS NOT TRUE")
            .select(
                "folder",
                lit(self.name).alias("kind"),
                reason.alias("problem"),
                "file_name",
                "missing_columns",
            )
        )


OUTCOME_FILES = FileKind(
    name="outcomes",
    is_of_kind=is_outcome_file,
    columns=schema.OUTCOME_HEADERS,
    required=schema.REQUIRED_OUTCOME_HEADERS,
    has_free_spelling=False,
    has_versions=False,
)
INTAKE_FILES = FileKind(
    name="intakes",
    is_of_kind=is_intake_file,
    columns={name: name for name in schema.INTAKE_COLUMNS},
    required=schema.REQUIRED_INTAKE_COLUMNS,
    has_free_spelling=True,
    has_versions=True,
)


def folder_inventory(data_files: DataFrame) -> DataFrame:
    """Return each folder's intake file count, latest intake file and whether it has an outcome file."""
    return (
        data_files.groupBy("folder")
        .agg(
            count_if(is_intake_file()).alias("intake_files"),
            bool_or(is_outcome_file()).alias("has_outcomes"),
        )
        .join(INTAKE_FILES.choose(data_files), "folder", "left")
        .select(
            "folder",
            "intake_files",
            "file_id",
            "file_name",
            "modified_at",
            "has_outcomes",
        )
    )


def header_report(data_files: DataFrame) -> DataFrame:
    """Return header validation results for all outcome and intake files."""
    outcomes, intakes = (
        kind.check_headers(kind.among(data_files))
        for kind in (OUTCOME_FILES, INTAKE_FILES)
    )
    return outcomes.unionByName(intakes).select(
        "file_id", "kind", "column_names", "missing_columns", "is_valid"
    )
