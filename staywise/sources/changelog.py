"""Merge-on-read upserts on plain Parquet: store numbered batches and read the latest row per key."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, pmod

from staywise.operators.ranking import first_per_group
from staywise.sources import files
from staywise.sources.scratch import local_table

BATCH = "batch_no"
# Number of batches between compactions of a bucket. Readers start from the bucket's latest snapshot.
SNAPSHOT_INTERVAL = 50

_COMMIT_MARKER = "_COMMITTED"


class BucketLayout(NamedTuple):
    """Storage layout that hash-partitions rows by a column and sorts within files to enable data skipping."""

    column: str
    buckets: int = 1
    sort_by: Sequence[str] = ()

    def bucket(self) -> Column:
        """Return an expression for the row's hash bucket."""
        return pmod(F.hash(self.column), lit(self.buckets)).alias("bucket")


class ChangeLog:
    """A keyed table stored as an append-only log of upsert batches.

    A batch writes only its own rows and becomes visible once its commit marker exists, so an interrupted
    writer leaves the table unchanged and can safely retry the batch. Compaction is staggered across buckets
    so that no batch rewrites them all. All versions of a key must hash to the same bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        key: Sequence[str],
        layout: BucketLayout | None = None,
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ) -> None:
        self.spark = spark
        self.path = path
        self.ddl = f"{ddl}, {BATCH} bigint"
        self.key = tuple(key)
        self.layout = layout or BucketLayout(self.key[0])
        self.snapshot_every = snapshot_every

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 for a new table."""
        return max(self._complete("batch"), default=-1)

    def note(self, batch_id: int) -> str:
        """Return the note committed with a batch."""
        return files.read_text(
            self.spark, f"{self.path}/batch-{batch_id}/{_COMMIT_MARKER}"
        ).removesuffix("\n")

    def upsert(
        self,
        batch_id: int,
        df: DataFrame,
        note: str = "",
        still_needed: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Commit ``df`` as batch ``batch_id``. Batches must be written in ascending order.

        ``still_needed`` is an optional retention filter that permanently drops rows during compaction.
        """
        self._write(
            f"batch-{batch_id}",
            df.withColumn(BATCH, lit(batch_id).cast("bigint")),
            note,
        )
        if due_buckets := [
            bucket
            for bucket in range(self.layout.buckets)
            if self._is_due(bucket, batch_id)
        ]:
            versions = self.versions(before=batch_id + 1, buckets=due_buckets)
            self._write(
                f"snapshot-{batch_id}",
                self.latest(still_needed(versions) if still_needed else versions),
                "",
            )

    def versions(
        self, before: int | None = None, buckets: Iterable[int] | None = None
    ) -> DataFrame:
        """Read current and superseded rows with their ``BATCH``, optionally limited by ``before`` and ``buckets``."""
        batch_ids, snapshot_ids = (
            [
                batch_id
                for batch_id in self._complete(kind)
                if before is None or batch_id < before
            ]
            for kind in ("batch", "snapshot")
        )
        partitions = set()
        for bucket in range(self.layout.buckets) if buckets is None else buckets:
            start = max(
                (
                    batch_id
                    for batch_id in snapshot_ids
                    if self._is_due(bucket, batch_id)
                ),
                default=-1,
            )
            folders = [
                f"snapshot-{start}",
                *(f"batch-{batch_id}" for batch_id in batch_ids if batch_id > start),
            ]
            partitions |= {(folder, f"bucket={bucket}") for folder in folders}
        root = files.escape_glob(self.path)
        paths = [
            f"{root}/{folder}/{name}"
            for folder in sorted({folder for folder, _ in partitions})
            for match in files.glob(self.spark, f"{root}/{folder}/bucket=*")
            if (folder, name := match.path.rpartition("/")[2]) in partitions
        ]
        return (
            self.spark.read.schema(self.ddl).parquet(*paths)
            if paths
            else local_table(self.spark, [], self.ddl)
        )

    def latest(self, versions: DataFrame) -> DataFrame:
        """Return the latest row per key. Filter ``versions`` by key first to reduce the shuffle."""
        return first_per_group(versions, self.key, [desc(BATCH)])

    def current(self) -> DataFrame:
        """Return the current state of the table."""
        return self.latest(self.versions()).drop(BATCH)

    def _is_due(self, bucket: int, batch_id: int) -> bool:
        return (batch_id + 1 + bucket) % self.snapshot_every == 0

    def _write(self, folder: str, df: DataFrame, note: str) -> None:
        bucketed_df = df.select("*", self.layout.bucket()).sortWithinPartitions(
            "bucket", *self.layout.sort_by
        )
        with files.replacing(self.spark, f"{self.path}/{folder}") as path:
            bucketed_df.write.partitionBy("bucket").parquet(path)
        files.write_text(
            self.spark, f"{self.path}/{folder}/{_COMMIT_MARKER}", f"{note}\n"
        )

    def _complete(self, kind: str) -> list[int]:
        markers = files.glob(
            self.spark, f"{files.escape_glob(self.path)}/{kind}-*/{_COMMIT_MARKER}"
        )
        return [
            int(marker.path.split("/")[-2].removeprefix(f"{kind}-"))
            for marker in markers
            if marker.size
        ]
