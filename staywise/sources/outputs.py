"""Write job results to an output folder as named tables and Markdown reports."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, to_json

from staywise.session import parallel_map
from staywise.sources import files
from staywise.sources.scratch import shared_folder

# Reports render tables in full up to this row count, and show summary statistics over all rows for larger ones.
MAX_REPORT_ROWS = 20_000

CSV_FOLDER = "csv"
# These options let strings and microsecond-precision timestamps round-trip without loss.
CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Nulls are written as empty fields and empty strings as "". The reader needs a sentinel nullValue to tell them apart.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\0"}


@dataclass(frozen=True)
class Section:
    """A report table's heading, build function, sort order and optional display transform."""

    heading: str
    build: Callable[[], DataFrame]
    order: Sequence[str] = ()
    display: Callable[[DataFrame], DataFrame] | None = None


class Outputs:
    """Writer for an output folder. Existing tables and reports are replaced only after the new write completes."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        """Write to ``folder``, defaulting to a new subfolder of the cluster's shared folder."""
        self.spark = spark
        self.folder = str(
            folder or f"{shared_folder(spark)}/staywise-output-{uuid.uuid4().hex}"
        ).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back so that downstream steps do not recompute it."""
        with files.replacing(self.spark, self.path(name)) as path:
            df.write.parquet(
                path, partitionBy=list(partition_by) or None, compression="zstd"
            )
        stored_df = self.spark.read.schema(df.schema).parquet(
            files.escape_glob(self.path(name))
        )
        return stored_df.select(*df.columns)

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table as CSV with a header, encoding arrays as JSON, and read it back."""
        json_cols = {
            name: to_json(name)
            for name, data_type in df.dtypes
            if data_type.startswith("array")
        }
        df = df.withColumns(json_cols)
        with files.replacing(self.spark, self.path(name)) as path:
            df.write.options(**CSV_OPTIONS).csv(path)
        return self.spark.read.options(**CSV_READ_OPTIONS).csv(
            files.escape_glob(self.path(name)), df.schema
        )

    def export_all(self) -> None:
        """Export every Parquet table, including report tables, as CSV with the same name under ``csv``."""
        names = {
            "/".join(file.path.split("/")[-name_depth - suffix_depth :][:name_depth])
            for pattern, name_depth, suffix_depth in (
                ("[^_]*", 1, 1),
                ("[^_]*/*=*", 1, 2),
                ("[^_]*/[^_]*", 2, 1),
            )
            for file in files.glob(
                self.spark, f"{files.escape_glob(self.folder)}/{pattern}/part-*.parquet"
            )
        }

        def export(name: str) -> None:
            self.write_csv(
                f"{CSV_FOLDER}/{name}",
                self.spark.read.parquet(files.escape_glob(self.path(name))),
            )

        parallel_map(
            self.spark,
            export,
            [
                name
                for name in names
                if "=" not in name and not name.endswith(".parquet")
            ],
        )

    def publish(
        self, name: str, title: str, intro: str, sections: Mapping[str, Section]
    ) -> dict[str, DataFrame]:
        """Write the sections concurrently as ``name/key`` tables, then combine them into the report ``name.md``.

        ``intro`` is the report's opening paragraph, which explains how to interpret the results.
        """

        def write_section(key: str) -> tuple[DataFrame, str]:
            section = sections[key]
            table = self.write(f"{name}/{key}", section.build())
            markdown = markdown_table(
                section.display(table) if section.display else table, section.order
            )
            return table, f"## {section.heading}\n\nTable `{name}/{key}`\n\n{markdown}"

        tables, rendered_sections = zip(
            *parallel_map(self.spark, write_section, sections)
        )
        with files.replacing(self.spark, self.path(f"{name}.md")) as path:
            files.write_text(
                self.spark,
                path,
                "\n\n".join([f"# {title}", intro, *rendered_sections]) + "\n",
            )
        return dict(zip(sections, tables))


def markdown_table(df: DataFrame, order_by: Sequence[str] = ()) -> str:
    """Render a DataFrame as a Markdown table. Above ``MAX_REPORT_ROWS``, summarise it instead of truncating."""
    rows = (df.orderBy(*order_by) if order_by else df).take(MAX_REPORT_ROWS + 1)
    if not rows:
        return "No rows."
    if len(rows) <= MAX_REPORT_ROWS:
        return _render_markdown(df.columns, rows)
    stat_exprs = [
        struct(F.count(name), F.min(name), F.max(name)) for name in df.columns
    ]
    count, *column_stats = df.agg(F.count("*"), *stat_exprs).first()
    summary = [(name, *stats) for name, stats in zip(df.columns, column_stats)]
    return f"Summary of all {count} rows:\n\n{_render_markdown(['column', 'filled', 'least', 'greatest'], summary)}"


def _render_markdown(headers: Sequence[str], rows: Sequence[Sequence]) -> str:
    lines = [headers, ["---"] * len(headers), *[map(_format_cell, row) for row in rows]]
    return "\n".join(f"| {' | '.join(line)} |" for line in lines)


def _format_cell(value: object) -> str:
    if value is None:
        return ""
    if isinstance(value, float):
        return f"{value:.4f}"
    return " ".join(str(value).splitlines()).replace("|", r"\|")
