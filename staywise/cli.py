"""Command-line interface: ``python -m staywise MODE --data FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from staywise.jobs import classification, clustering, deliveries, imports, stays
from staywise.queries import catalog
from staywise.schema import SchemaError
from staywise.session import build_session
from staywise.sources.outputs import CSV_FOLDER, Outputs
from staywise.streaming.arrivals import stream_arrival_features, stream_score_arrivals
from staywise.streaming.breeds import stream_breed_outcome_counts
from staywise.streaming.deliveries import stream_intake_files
from staywise.streaming.stays import stream_stay_enrichment

BATCH_JOBS: dict[str, Callable[[SparkSession, str, str], DataFrame]] = {
    "classification": classification.classification_job,
    "clustering": clustering.long_stay_clustering_job,
    "preprocessing-check": classification.preprocessing_check_job,
    "cross-validation": classification.cross_validation_job,
    "holdout": classification.holdout_training_job,
    "grid-search": classification.grid_search_job,
    "smoothing-search": classification.smoothing_search_job,
    "score-arrivals": classification.score_arrivals,
    "clustering-export": clustering.clustering_export_job,
    "final-profile": clustering.final_profile_job,
    "pca-comparison": clustering.pca_comparison_job,
    "silhouette-validation": clustering.silhouette_validation_job,
    "threshold-comparison": clustering.threshold_comparison_job,
    "enrich-stays": stays.stay_enrichment_job,
    "ingest-outcomes": deliveries.ingest_outcome_files,
    "ingest-intakes": deliveries.ingest_intake_files,
    "folder-stays": deliveries.folder_stay_job,
}
# These jobs track their read progress, so they require append-only tables and cannot run on a fresh import.
INCREMENTAL_JOBS: dict[str, Callable[[SparkSession, str, str], DataFrame]] = {
    "refresh-stays": stays.stay_table_refresh,
    "stream-intakes": stream_intake_files,
    "stream-stays": stream_stay_enrichment,
    "stream-breed-counts": stream_breed_outcome_counts,
    "stream-arrival-features": stream_arrival_features,
    "stream-arrival-scores": stream_score_arrivals,
}
JOBS = BATCH_JOBS | INCREMENTAL_JOBS
# Job-specific parameters and their argparse settings.
JOB_OPTIONS = {
    "files_per_batch": {
        "type": int,
        "metavar": "N",
        "help": "commit after this many input files",
    },
    "first_load_before": {
        "metavar": "TIME",
        "help": "a new table starts with the records received before this",
    },
}
EXIT_BAD_INPUT = 1


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job, plus ``query`` for individual analyses."""
    common_parser = argparse.ArgumentParser(add_help=False)
    source_group = common_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--data", metavar="FOLDER", help="folder of the Parquet input tables"
    )
    source_group.add_argument(
        "--csv",
        nargs=2,
        metavar=("OUTCOMES", "INTAKES"),
        help="CSV exports; the newest matching intake file counts",
    )
    source_group.add_argument(
        "--deliveries",
        metavar="FOLDER",
        help="folder that holds one folder of CSV files per site",
    )
    common_parser.add_argument(
        "--output",
        metavar="FOLDER",
        required=True,
        help="folder for tables and reports",
    )
    common_parser.add_argument(
        "--export", action="store_true", help="also write the tables as CSV, under csv/"
    )
    common_parser.add_argument(
        "--master", help="Spark master, if it is not given to spark-submit"
    )

    parser = argparse.ArgumentParser(
        prog="staywise",
        description="Outcome and length-of-stay analytics for shelters.",
    )
    subparsers = parser.add_subparsers(dest="mode", metavar="MODE", required=True)
    for name, job in JOBS.items():
        summary = inspect.getdoc(job).splitlines()[0].replace("``", "")
        job_parser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=summary.replace("%", "%%"),
            description=summary,
        )
        for option in _get_job_options(job):
            job_parser.add_argument(
                f"--{option.replace('_', '-')}",
                default=argparse.SUPPRESS,
                **JOB_OPTIONS[option],
            )
    query_parser = subparsers.add_parser(
        "query",
        parents=[common_parser],
        help="Write one analysis as a table of its name.",
    )
    query_parser.add_argument(
        "name",
        choices=sorted(catalog.all_queries()),
        metavar="NAME",
        help="one of %(choices)s",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job or query, show the first rows of its main table, and return the exit code."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.mode in INCREMENTAL_JOBS and not args.data:
        parser.error(f"{args.mode} reads only what is new and needs --data")
    try:
        result_df = _run_command(build_session(args.master), args)
    except (FileNotFoundError, SchemaError) as error:
        print(f"staywise: {error}", file=sys.stderr)
        return EXIT_BAD_INPUT
    result_df.show(truncate=40)
    print(f"Tables and reports are in {args.output}")
    return 0


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    data_dir = args.data or f"{args.output}/imported"
    if args.csv:
        imports.import_exports(spark, *args.csv, data_dir)
    elif args.deliveries:
        imports.import_deliveries(spark, args.deliveries, data_dir)
    writer = Outputs(spark, args.output)
    name = getattr(args, "name", args.mode)
    if args.mode == "query":
        result_df = writer.write(name, catalog.all_queries()[name](spark, data_dir))
    else:
        options = {
            option: value
            for option, value in vars(args).items()
            if option in JOB_OPTIONS
        }
        result_df = JOBS[name](spark, data_dir, args.output, **options)
    if args.export:
        writer.export_all()
        if args.mode != "query":
            writer.write_csv(f"{CSV_FOLDER}/{name}-result", result_df)
    return result_df


def _get_job_options(job: Callable[..., DataFrame]) -> list[str]:
    return [name for name in inspect.signature(job).parameters if name in JOB_OPTIONS]
