"""Tests for the CLI and for how jobs handle missing inputs. File contents are synthetic."""

import json

import pandas as pd
import pytest

from staywise import cli
from staywise.jobs.stays import stay_enrichment_job
from staywise.queries.encoding import engineered_features
from staywise.queries.models import forest_predictions
from staywise.schema import OPTIONAL_INTAKE_COLUMNS, SchemaError
from staywise.sources.scratch import local_table
from staywise.sources.tables import OUTCOMES
from tests.odd_rows import INTAKE_HEADER, OUTCOME_HEADER
from tests.support import write_table

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def site(tmp_path):
    site_dir = tmp_path / "sites" / "north [1]"
    site_dir.mkdir(parents=True)
    (site_dir / "outcomes.csv").write_text(
        f"{OUTCOME_HEADER}\nX1,Bo,2024-01-03 12:00:00,Adoption,,Dog,,,Pug Mix,Tan\n"
    )
    (site_dir / "intakes.csv").write_text(
        f"{INTAKE_HEADER}\nX1,2024-01-01,Stray,Healthy,Intact Male,2 weeks,Pug,Tan\n"
    )
    return site_dir


@pytest.mark.parametrize(
    "arguments",
    [["regression", "--data", "d"], ["stream-stays", "--deliveries", "d"], []],
)
def test_rejects_unknown_modes_and_unsupported_sources(arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*arguments, "--output", "o"])
    assert exc_info.value.code == 2


@pytest.mark.parametrize("mode", ["classification", "clustering"])
def test_job_fails_before_writing_when_inputs_are_missing(
    mode, records, tmp_path, capsys
):
    command = [mode, "--data", str(tmp_path), "--output", str(tmp_path / "out")]
    write_table(tmp_path / "outcomes.parquet", "outcomes", records["outcomes"])
    assert cli.main(command) == cli.EXIT_BAD_INPUT
    assert "intakes not found" in capsys.readouterr().err
    write_table(
        tmp_path / "intakes.parquet",
        "intakes",
        records["intakes"],
        without=["datetime", "breed"],
    )
    assert cli.main(command) == cli.EXIT_BAD_INPUT
    assert "datetime, breed" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_allows_missing_optional_intake_columns(spark, records, tmp_path):
    write_table(tmp_path / "outcomes.parquet", "outcomes", records["outcomes"])
    write_table(
        tmp_path / "intakes.parquet",
        "intakes",
        records["intakes"],
        without=OPTIONAL_INTAKE_COLUMNS,
    )
    counts_df = stay_enrichment_job(spark, str(tmp_path)).selectExpr(
        "count(intake_row)", "count(intake_found_location)"
    )
    matched_count, location_count = counts_df.first()
    assert matched_count > 0 and location_count == 0


def test_numeric_animal_ids_are_cast_to_string(spark):
    fields = "outcome_row int, animal_id int, datetime string, outcome_type string, animal_type string"
    outcomes_df = OUTCOMES.conform(
        local_table(spark, [(1, 4711, None, None, None)], fields)
    )
    assert (dict(outcomes_df.dtypes)["outcome_row"], outcomes_df.first().animal_id) == (
        "bigint",
        "4711",
    )


def test_jobs_and_queries_accept_csv_input(site, tmp_path):
    csv_args = [
        "--csv",
        f"{site.parent}/*/outcomes.csv",
        f"{site.parent}/*/intakes*.csv",
        "--output",
        str(tmp_path),
    ]
    assert cli.main(["enrich-stays", *csv_args]) == 0
    assert cli.main(["query", "intake_ages", *csv_args]) == 0
    assert pd.read_parquet(
        tmp_path / "enriched_stays"
    ).length_of_stay_days.tolist() == [2.5]
    assert pd.read_parquet(tmp_path / "intake_ages").age_days.tolist() == [14.0]


def test_csv_export_serializes_array_columns_as_json(site, tmp_path):
    source_args = ["--deliveries", str(site.parent)]
    assert (
        cli.main(
            [
                "query",
                "file_header_check",
                *source_args,
                "--output",
                str(tmp_path),
                "--export",
            ]
        )
        == 0
    )
    exported = pd.concat(
        map(pd.read_csv, (tmp_path / "csv/file_header_check").glob("*.csv"))
    ).set_index("kind")
    assert json.loads(exported.column_names["outcomes"]) == OUTCOME_HEADER.split(",")


def test_cli_options_are_passed_to_job(data_dir, tmp_path):
    full_load_args = ["--first-load-before", "2200-01-01"]
    assert (
        cli.main(
            [
                "refresh-stays",
                "--data",
                data_dir,
                "--output",
                str(tmp_path),
                *full_load_args,
            ]
        )
        == 0
    )
    assert [batch.name for batch in (tmp_path / "stay_table/stays").iterdir()] == [
        "batch-0"
    ]


def test_folder_stays_rerun_overwrites_output(site, tmp_path):
    output_dir = tmp_path / "out [a]"
    for _ in range(2):
        assert (
            cli.main(
                [
                    "folder-stays",
                    "--deliveries",
                    str(site.parent),
                    "--output",
                    str(output_dir),
                ]
            )
            == 0
        )
    stays = pd.concat(map(pd.read_csv, (output_dir / "folder_stays").glob("*.csv")))
    assert stays[["folder", "length_of_stay_bin"]].values.tolist() == [
        [site.name, "1-7 days"]
    ]
