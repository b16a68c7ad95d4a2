"""Tests for output and intermediate table locations, overwrite behaviour and recovery from failed writes."""

from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql.functions import raise_error

from staywise.sources import files
from staywise.sources.outputs import Outputs, Section
from staywise.sources.scratch import (
    ResultTooLargeError,
    collect_bounded,
    local_table,
    materialize,
    shared_folder,
)
from tests.support import assert_same_rows


def test_overwrite_backs_up_table_and_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for num_rows in (3, 2):
        Outputs(spark, tmp_path).write("table", spark.range(num_rows))
    [backup_path] = (tmp_path / files.REPLACED).iterdir()
    assert [
        len(pd.read_parquet(path)) for path in (backup_path, tmp_path / "table")
    ] == [3, 2]
    assert {path.name for path in tmp_path.iterdir()} == {
        "notes.txt",
        "table",
        files.REPLACED,
    }


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    writer = Outputs(spark, tmp_path)
    writer.write("table", spark.range(3))
    with pytest.raises(Exception, match="stopped by the test"):
        writer.write(
            "table",
            spark.range(3).where(raise_error("stopped by the test").cast("boolean")),
        )
    assert len(pd.read_parquet(tmp_path / "table")) == 3


def test_report_escapes_cells_and_summarizes_instead_of_truncating(spark, tmp_path):
    sections = {
        "odd": Section(
            "Odd",
            lambda: local_table(
                spark, [("a|b\nc", 0.5, None)], "t string, x double, gap int"
            ),
        ),
        "long": Section("Long", lambda: spark.range(500), ["id"]),
        "huge": Section("Huge", lambda: spark.range(10**6, 2 * 10**6), ["id"]),
    }
    for _ in range(2):
        tables = Outputs(spark, tmp_path).publish("report", "Title", "Lead.", sections)
    text = (tmp_path / "report.md").read_text()
    assert r"| a\|b c | 0.5000 |  |" in text
    assert (
        all(f"| {row_id} |" in text for row_id in range(500))
        and tables["long"].count() == 500
    )
    assert (
        text.endswith("| id | 1000000 | 1000000 | 1999999 |\n")
        and "| 1000001 |" not in text
    )


def test_failed_replace_rolls_back_to_previous_table(spark, tmp_path):
    Outputs(spark, tmp_path).write("table", spark.range(3))
    with pytest.raises(Exception, match="_writing-table"), files.replacing(
        spark, f"{tmp_path}/table"
    ):
        pass
    assert len(pd.read_parquet(tmp_path / "table")) == 3


def test_interrupted_replace_is_completed_on_next_run(spark, tmp_path):
    version = "table-20240101T000000-0000000b"
    spark.range(1).write.parquet(f"{tmp_path}/_writing-table-20240101T000000-0000000a")
    assert not files.recover_interrupted_replace(spark, f"{tmp_path}/table")
    spark.range(2).write.parquet(f"{tmp_path}/_writing-{version}")
    spark.range(3).write.parquet(f"{tmp_path}/{files.REPLACED}/{version}")
    with pytest.raises(InterruptedError), files.replacing(spark, f"{tmp_path}/table"):
        raise InterruptedError
    assert len(pd.read_parquet(tmp_path / "table")) == 2


def test_export_all_writes_every_table_as_csv(spark, tmp_path):
    writer = Outputs(spark, tmp_path)
    df = local_table(spark, [(1, "a"), (2, "b")], "id int, kind string")
    for name, partition_cols in {
        "plain": [],
        "report/section": [],
        "partitioned": ["kind"],
    }.items():
        writer.write(name, df, partition_cols)
    writer.write("plain", df)
    writer.export_all()
    export_dirs = {file.parent for file in (tmp_path / "csv").rglob("*.csv")}
    assert export_dirs == {
        tmp_path / "csv" / name for name in ("plain", "report/section", "partitioned")
    }
    for export_dir in export_dirs:
        assert_same_rows(
            pd.concat(map(pd.read_csv, export_dir.glob("*.csv"))).values.tolist(), df
        )


def test_materialize_writes_to_checkpoint_dir(spark):
    [file_path] = materialize(spark.range(1, numPartitions=1), "probe").inputFiles()
    assert (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()[5:]
    ) in file_path


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    stub_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(stub_spark)


def test_make_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.make_temporary_folder(spark, str(tmp_path))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "levels")) == 5
    with pytest.raises(ResultTooLargeError, match="levels"):
        collect_bounded(spark.range(6), 5, "levels")
