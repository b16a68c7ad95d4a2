"""Incremental refreshes and streams match the batch result, regardless of input order, failures and restarts."""

from datetime import datetime
from pathlib import Path
from random import Random

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from staywise.jobs.deliveries import ingest_intake_files
from staywise.jobs.stays import stay_enrichment_job, stay_table_refresh
from staywise.plans.features import arrival_features
from staywise.plans.stay_table import BUCKETS, StayTable
from staywise.sources import files
from staywise.sources.changelog import ChangeLog, BucketLayout
from staywise.sources.scratch import local_table, scratch_path
from staywise.sources.tables import ARRIVALS, DATA_FILES, read_history
from staywise.streaming.arrivals import stream_arrival_features, stream_score_arrivals
from staywise.streaming.breeds import stream_breed_outcome_counts
from staywise.streaming.deliveries import IntakeDownloads, stream_intake_files
from staywise.streaming.stays import stream_stay_enrichment
from tests.odd_rows import INTAKE_HEADER
from tests.support import assert_same_rows, collect_rows, write_table

NUM_BATCHES = 3


@pytest.fixture
def deliver(records, tmp_path):
    """Return a function that writes selected batches of a shuffled table and returns the input directory."""

    def write_batches(name, batch_ids=range(NUM_BATCHES)):
        shuffled = Random(name).sample(records[name], len(records[name]))
        for batch_id in batch_ids:
            write_table(
                tmp_path / "feed" / f"{name}.parquet" / f"{batch_id}.parquet",
                name,
                shuffled[batch_id::NUM_BATCHES],
            )
        return str(tmp_path / "feed")

    return write_batches


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a function that injects a one-time commit failure after the batch's rows have been written."""

    def inject_failure(path_fragment):
        original_write_text = files.write_text

        def failing_write_text(spark, path, text):
            if path_fragment in path:
                monkeypatch.undo()
                raise OSError("stopped by the test")
            original_write_text(spark, path, text)

        monkeypatch.setattr(files, "write_text", failing_write_text)

    return inject_failure


def test_changelog_reads_from_latest_snapshot(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path), "k string, v int", ["k"], snapshot_every=2)
    assert collect_rows(log.current()) == []
    for batch_id, rows in enumerate(
        [[("a", 0), ("b", 0)], [("b", 1)], [("a", 2), ("c", 2)]]
    ):
        log.upsert(
            batch_id,
            local_table(spark, rows, "k string, v int"),
            note=f"note {batch_id}",
        )
    assert_same_rows(log.current(), [("a", 2), ("b", 1), ("c", 2)])
    assert_same_rows(log.versions(before=2), [("a", 0, 0), ("b", 1, 1)])
    assert (log.last_batch(), log.note(1)) == (2, "note 1")


def test_bucket_compaction_is_staggered(spark, tmp_path):
    log = ChangeLog(
        spark,
        str(tmp_path),
        "k bigint, v int",
        ["k"],
        BucketLayout("k", buckets=4),
        snapshot_every=2,
    )
    for batch_id in range(3):
        log.upsert(
            batch_id,
            spark.range(10 * batch_id, 40, numPartitions=1).selectExpr(
                "id AS k", f"{batch_id} AS v"
            ),
        )
    assert_same_rows(log.current(), [(key, min(key // 10, 2)) for key in range(40)])
    assert sorted(path.name for path in tmp_path.glob("snapshot-2/bucket=*")) == [
        "bucket=1",
        "bucket=3",
    ]


def test_refresh_includes_timestamp_ties_and_late_records(spark, tmp_path):
    def write_record(name, row_id, event_date, received_at):
        record = {
            f"{name[:-1]}_row": row_id,
            "animal_id": "X1",
            "datetime": event_date,
            "received_at": received_at,
        }
        write_table(tmp_path / f"{name}.parquet" / f"{row_id}.parquet", name, [record])

    write_record("intakes", 1, "2023-01-01", datetime(2023, 1, 1))
    write_record("outcomes", 1, "2024-03-10", datetime(2024, 3, 11))
    assert (
        stay_table_refresh(spark, str(tmp_path), tmp_path).first().length_of_stay_days
        == 434
    )
    write_record("outcomes", 2, "2024-03-11", datetime(2024, 3, 11))
    write_record("intakes", 2, "2024-03-05", datetime(2024, 3, 5))
    refreshed_df = stay_table_refresh(spark, str(tmp_path), tmp_path)
    assert_same_rows(
        refreshed_df.select("change_kind", "length_of_stay_days"),
        [("updated", 5.0), ("inserted", 6.0)],
    )
    stays_df = refreshed_df.drop("change_kind")
    assert_same_rows(
        stays_df, stay_enrichment_job(spark, str(tmp_path)).select(stays_df.columns)
    )


def test_small_batch_prunes_buckets_and_cleans_up_scratch_files(
    spark, data_dir, tmp_path, monkeypatch
):
    history = read_history(spark, data_dir)
    table = StayTable(spark, str(tmp_path))
    files_read = []
    table.apply(0, *(df.where("animal_id IS DISTINCT FROM 'X1'") for df in history))
    original_versions = ChangeLog.versions
    scratch_dir = Path(scratch_path(spark, "probe").removeprefix("file:")).parent

    def versions_spy(*args, **kwargs):
        df = original_versions(*args, **kwargs)
        files_read.extend(df.inputFiles())
        return df

    monkeypatch.setattr(ChangeLog, "versions", versions_spy)
    scratch_before = set(scratch_dir.iterdir())
    table.apply(
        1,
        *(
            df.where("animal_id = 'X1'").withColumn("datetime", lit("2024-01-01"))
            for df in history
        ),
    )
    assert len({Path(file).parent for file in files_read}) == 2
    assert len(list(tmp_path.glob("*/batch-0/bucket=*"))) == 2 * BUCKETS
    assert set(scratch_dir.iterdir()) == scratch_before


def test_snapshots_exclude_superseded_downloads(spark, tmp_path):
    downloads = IntakeDownloads(spark, str(tmp_path), snapshot_every=3)
    for batch_id, folder in enumerate(["north", "north", "south"]):
        file_row = (
            batch_id,
            folder,
            "intakes.csv",
            datetime(2024, 1, 1 + batch_id),
            f"{INTAKE_HEADER}\nX{batch_id}",
        )
        downloads.apply(batch_id, local_table(spark, [file_row], DATA_FILES.ddl))
    assert sorted(pd.read_parquet(tmp_path / "records/snapshot-2").animal_id) == [
        "X1",
        "X2",
    ]
    assert_same_rows(
        downloads.records().select("folder", "animal_id"),
        [("north", "X1"), ("south", "X2")],
    )


def test_refresh_recovers_from_failure_and_is_idempotent(
    spark, data_dir, tmp_path, stop_before_commit
):
    expected = collect_rows(stay_table_refresh(spark, data_dir))
    assert {row[-1] for row in expected} == {"inserted", "updated", "unchanged"}
    stop_before_commit("stays/batch-1")
    with pytest.raises(OSError, match="stopped"):
        stay_table_refresh(spark, data_dir, tmp_path)
    for _ in range(2):
        assert_same_rows(stay_table_refresh(spark, data_dir, tmp_path), expected)


def test_late_intakes_update_existing_stays(
    spark, data_dir, tmp_path, deliver, stop_before_commit
):
    deliver("intakes", [0])
    stop_before_commit("stays/batch-1")
    with pytest.raises(StreamingQueryException, match="stopped"):
        stream_stay_enrichment(spark, deliver("outcomes"), tmp_path, files_per_batch=2)
    stays_df = stream_stay_enrichment(
        spark, deliver("intakes", [1, 2]), tmp_path, files_per_batch=1
    )
    assert_same_rows(
        stays_df, stay_enrichment_job(spark, data_dir).select(stays_df.columns)
    )


def test_newer_downloads_replace_older_ones(
    spark, data_dir, tmp_path, deliver, stop_before_commit
):
    input_dir = deliver("data_files")
    stop_before_commit("files/batch-1")
    with pytest.raises(StreamingQueryException, match="stopped"):
        stream_intake_files(spark, input_dir, tmp_path, files_per_batch=1)
    assert_same_rows(
        stream_intake_files(spark, input_dir, tmp_path),
        ingest_intake_files(spark, data_dir),
    )
    assert "newest_is_broken" in set(
        pd.read_parquet(tmp_path / "live_intakes/invalid_files").folder
    )


def test_outcomes_are_counted_exactly_once_after_restart(
    spark, data_dir, tmp_path, deliver, stop_before_commit
):
    input_dir = deliver("outcomes")
    stop_before_commit("batch-1")
    with pytest.raises(StreamingQueryException, match="stopped"):
        stream_breed_outcome_counts(spark, input_dir, tmp_path, files_per_batch=1)
    assert_same_rows(
        stream_breed_outcome_counts(spark, input_dir, tmp_path),
        stream_breed_outcome_counts(spark, data_dir),
    )


def test_arrivals_are_deduplicated_across_restarts(spark, data_dir, tmp_path, deliver):
    stream_arrival_features(spark, deliver("arrivals", [0]), tmp_path)
    features_df = stream_arrival_features(
        spark, deliver("arrivals", [1, 2]), tmp_path, files_per_batch=1
    )
    assert_same_rows(features_df, arrival_features(ARRIVALS.read(spark, data_dir)))


def test_heavily_duplicated_arrival_is_written_once(spark, records, tmp_path):
    first = records["arrivals"][0]
    second = records["arrivals"][-1]
    write_table(
        tmp_path / "arrivals.parquet", "arrivals", [first] * 25_000 + [second, first]
    )
    result_df = stream_arrival_features(spark, str(tmp_path)).select("arrival_id")
    assert_same_rows(result_df, [(first["arrival_id"],), (second["arrival_id"],)])
