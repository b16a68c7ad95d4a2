"""Test CSV ingestion against Python's csv module. All file contents are synthetic."""

import csv
import io
import os
import re
from random import Random

import pandas as pd
import pytest
from pyspark.sql.functions import col, isnull, lit, spark_partition_id

from staywise import schema
from staywise.jobs import deliveries
from staywise.queries.records import file_header_check
from staywise.sources import csv_files, csv_text
from staywise.sources.outputs import Outputs
from staywise.sources.scratch import local_table
from tests.odd_rows import BYTE_ORDER_MARK, INTAKE_HEADER, OUTCOME_HEADER
from tests.support import assert_same_rows, collect_rows

CSV_FRAGMENTS = ["a", "é", ",", '"', "\n", "\r\n", " ", "\\", "NA", "#"]


def parse_csv(text):
    return [
        fields
        for fields in csv.reader(
            io.StringIO(text.removeprefix(BYTE_ORDER_MARK), newline="")
        )
        if fields
    ]


def get_normalized_header(file):
    names = next(iter(parse_csv(file["file_text"])), [])
    if file["file_name"] == "outcomes.csv":
        return names
    return ["_".join(re.findall("[a-z0-9]+", name.lower())) for name in names]


def get_missing_columns(file):
    is_outcomes = file["file_name"] == "outcomes.csv"
    required = (
        schema.REQUIRED_OUTCOME_HEADERS
        if is_outcomes
        else schema.REQUIRED_INTAKE_COLUMNS
    )
    return [name for name in required if name not in get_normalized_header(file)]


def iter_valid_records(text, header, columns):
    for record_no, fields in enumerate(parse_csv(text)[1:], 1):
        if len(fields) <= len(header):
            values = dict(reversed(list(zip(header, fields))))
            non_null_values = {
                name: value
                for name, value in values.items()
                if value not in csv_text.NULL_TOKENS
            }
            yield record_no, *map(non_null_values.get, columns)


def filter_intake_files(files):
    return [
        file for file in files if re.fullmatch(r"intakes.*\.csv", file["file_name"])
    ]


def get_latest_file_per_folder(files):
    sorted_by_name = sorted(
        filter_intake_files(files), key=lambda file: file["file_name"], reverse=True
    )
    return list(
        {
            file["folder"]: file
            for file in sorted(sorted_by_name, key=lambda file: file["modified_at"])
        }.values()
    )


def parse_outcome_records(files):
    return [
        (file["folder"], *record)
        for file in files
        if file["file_name"] == "outcomes.csv" and not get_missing_columns(file)
        for record in iter_valid_records(
            file["file_text"], get_normalized_header(file), schema.OUTCOME_HEADERS
        )
    ]


def generate_random_text(rng):
    return "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(4)))


@pytest.mark.parametrize("large_file_bytes", [csv_text.LARGE_FILE_BYTES, 150])
def test_parser_matches_csv_module_on_random_files(spark, large_file_bytes):
    rng = Random(7)
    texts = ["x,y,z\n" + '"' + 'long, ""quoted""\n' * 5000 + '",b\n']
    for _ in range(100):
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerow(rng.choices("xyz", k=3))
        writer.writerows(
            [generate_random_text(rng) for _ in range(rng.randrange(5))]
            for _ in range(rng.randrange(25))
        )
        texts.append(rng.choice(["", BYTE_ORDER_MARK]) + buffer.getvalue())
    files_df = local_table(spark, enumerate(texts), "id int, body string")
    files_df = files_df.withColumn("header", csv_text.header_names("body"))
    parsed_df = csv_text.parse_records(
        files_df,
        ["id"],
        "body",
        "header",
        {name: name for name in "xyz"},
        large_file_bytes,
    )
    expected = [
        (n, *record)
        for n, text in enumerate(texts)
        for record in iter_valid_records(text, parse_csv(text)[0], "xyz")
    ]
    assert_same_rows(
        parsed_df.where(isnull("overlong_record")).drop("overlong_record"), expected
    )


def test_header_check(spark, data_dir, records):
    files = records["data_files"]
    files_by_kind = {
        "outcomes": [file for file in files if file["file_name"] == "outcomes.csv"],
        "intakes": filter_intake_files(files),
    }
    expected = [
        (
            file["file_id"],
            kind,
            get_normalized_header(file),
            get_missing_columns(file),
            not get_missing_columns(file),
        )
        for kind, matching_files in files_by_kind.items()
        for file in matching_files
    ]
    assert_same_rows(file_header_check(spark, data_dir), expected)


def test_ingests_outcome_files_and_reports_rejects(spark, data_dir, records, tmp_path):
    assert_same_rows(
        deliveries.ingest_outcome_files(spark, data_dir, tmp_path),
        parse_outcome_records(records["data_files"]),
    )
    quarantined = pd.read_parquet(
        tmp_path / "outcomes_records" / "status=too_many_fields"
    ).query("folder == 'awkward'")
    assert quarantined[["record_no", "overlong_record"]].values.tolist() == [
        [2, "X1,2024-01-02,too,many,fields,in,here"]
    ]
    assert "empty" in set(pd.read_parquet(tmp_path / "outcomes_rejected").folder)


def test_ingests_only_latest_intake_file_per_folder(spark, data_dir, records):
    expected = [
        (file["folder"], record_no, file["file_id"], *values)
        for file in get_latest_file_per_folder(records["data_files"])
        if not get_missing_columns(file)
        for record_no, *values in iter_valid_records(
            file["file_text"], get_normalized_header(file), schema.INTAKE_COLUMNS
        )
    ]
    assert_same_rows(deliveries.ingest_intake_files(spark, data_dir), expected)


def test_stays_are_matched_within_valid_folders(spark, data_dir, records, tmp_path):
    stays_df = deliveries.folder_stay_job(spark, data_dir, tmp_path)
    valid_folders = {
        file["folder"]
        for file in get_latest_file_per_folder(records["data_files"])
        if not get_missing_columns(file)
    }
    expected = [
        record
        for record in parse_outcome_records(records["data_files"])
        if record[0] in valid_folders
    ]
    assert_same_rows(stays_df.select(stays_df.columns[:12]), expected)
    matches_df = stays_df.where("folder = 'awkward'").select(
        "record_no", "intake_record_no", "length_of_stay_days"
    )
    assert_same_rows(
        matches_df,
        [(1, 2, 8.0), (3, 2, 0.0), (4, None, None), (5, None, None), (6, None, None)],
    )
    rejected = pd.read_parquet(tmp_path / "rejected_folders").set_index(
        ["folder", "kind"]
    )
    assert rejected.problem["no_intakes", "intakes"] == "missing_file"
    assert "datetime" in rejected.missing_columns["newest_is_broken", "intakes"]


def test_csv_output_round_trips_and_overwrites_previous_output(spark, tmp_path):
    rng = Random(8)
    rows = [
        (None, -1),
        ("\r", -2),
        *((generate_random_text(rng), i) for i in range(500)),
    ]
    df = local_table(spark, rows, "body string, id int").withColumns(
        {
            "at": lit("2023-03-12 02:30:00.000001").cast("timestamp_ntz"),
            "third": col("id") / 3,
        }
    )
    Outputs(spark, tmp_path).write_csv("table", df.limit(3))
    assert_same_rows(Outputs(spark, tmp_path).write_csv("table", df), df)


def test_reads_csv_exports_from_disk(spark, tmp_path):
    record = 'X1,None,2024-01-02,Died,,Cat,,,"a,\n""b""",'
    (tmp_path / "outcomes.csv").write_text(
        f"{BYTE_ORDER_MARK}{OUTCOME_HEADER}\n{record}\n"
    )
    for age_seconds, name in enumerate(["intakes (new).csv", "intakes.csv"]):
        (tmp_path / name).write_text(
            f"{INTAKE_HEADER.replace('_', '. ').upper()}\nX1,2024-01-01,{name},N/A,,,,\n"
        )
        os.utime(tmp_path / name, (1000 - age_seconds, 1000 - age_seconds))
    outcomes_df = csv_files.read_outcome_csv(spark, f"{tmp_path}/outcomes.csv").records
    intakes_df = csv_files.read_intake_csv(spark, f"{tmp_path}/intakes*.csv").records
    assert collect_rows(outcomes_df.select("animal_id", "animal_name", "breed")) == [
        ("X1", None, 'a,\n"b"')
    ]
    details_df = intakes_df.select("intake_type", "intake_condition", "found_location")
    assert collect_rows(details_df) == [("intakes (new).csv", None, None)]
    with pytest.raises(FileNotFoundError, match="absent"):
        csv_files.read_intake_csv(spark, f"{tmp_path}/absent*.csv")
    with pytest.raises(schema.SchemaError, match="intake_type, intake_condition"):
        csv_files.read_intake_csv(spark, f"{tmp_path}/outcomes.csv")


@pytest.mark.parametrize(
    ("name", "is_split"), [("Bo, the boss", True), ("Bo,\nthe boss", False)]
)
def test_large_csv_is_split_into_partitions_unless_multiline(
    spark, tmp_path, name, is_split
):
    lines = [f'X{i},"{name}",2024-01-02,Died,,Cat,,,,' for i in range(2000)]
    (tmp_path / "outcomes.csv").write_text(
        "\r\n".join([BYTE_ORDER_MARK + OUTCOME_HEADER, *lines]), newline=""
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    outcomes_df = csv_files.read_outcome_csv(
        session, f"{tmp_path}/outcomes.csv"
    ).records
    assert (outcomes_df.select(spark_partition_id()).distinct().count() > 1) == is_split
    sorted_df = outcomes_df.orderBy("outcome_row").select("animal_id", "animal_name")
    assert collect_rows(sorted_df) == [(f"X{i}", name) for i in range(2000)]


@pytest.mark.parametrize("name", ["Bo, the boss", "Bo,\nthe boss"])
def test_quarantines_csv_records_with_too_many_fields(spark, tmp_path, name, caplog):
    malformed_records = [
        "A2,Rex,Jr,2024-01-02,Adoption,Dog",
        f'A4,"{name}",2024-01-02,Died,Cat,',
    ]
    header = "AnimalID,Name,DateTime,OutcomeType,AnimalType"
    valid_records = [f'A1,"{name}",2024-01-02,Died,Cat', 'A3,",,,,,"']
    (tmp_path / "outcomes.csv").write_text(
        "\n".join(
            [
                header,
                valid_records[0],
                malformed_records[0],
                valid_records[1],
                malformed_records[1],
            ]
        )
    )
    valid_df, quarantined_df = csv_files.read_outcome_csv(
        spark, f"{tmp_path}/outcomes.csv"
    )
    assert_same_rows(
        valid_df.select("animal_id", "animal_name"), [("A1", name), ("A3", ",,,,,")]
    )
    assert (
        sorted(row.overlong_record.strip() for row in quarantined_df.collect())
        == malformed_records
    )
    assert (
        "2 records have more fields" in caplog.text and "breed" not in valid_df.columns
    )
