"""A persisted stay table, updated incrementally from outcomes and intakes that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, desc, isnotnull, lit, when

from staywise.operators.lookup import LookupTable
from staywise.operators.ranking import first_per_group
from staywise.plans.stays import INTAKE_DETAILS, match_intakes, record_time, trimmed_id
from staywise.schema import INTAKE_COLUMNS, OUTCOME_COLUMNS
from staywise.session import parallel_map, run_concurrently
from staywise.sources.changelog import BATCH, ChangeLog, BucketLayout
from staywise.sources.scratch import materialize, short_lived_scratch
from staywise.sources.tables import string_fields_ddl

MATCH_COLUMNS = (
    "intake_row",
    "intake_datetime",
    "length_of_stay_days",
    "length_of_stay_bin",
)
# Session config key and default for the number of animal ID hash buckets. Applies only to new tables.
BUCKETS_SETTING = "spark.staywise.stayTableBuckets"
BUCKETS = 16

_MATCH_KEY_SCHEMA = "match_id string, match_time timestamp_ntz"
_OUTCOME_RECORD = ("outcome_row", *OUTCOME_COLUMNS)
_INTAKE_RECORD = ("intake_row", *INTAKE_COLUMNS)
_STAY_SCHEMA = f"""
    outcome_row bigint, {string_fields_ddl(OUTCOME_COLUMNS)}, intake_row bigint, intake_datetime timestamp_ntz,
    {string_fields_ddl(tuple(f"intake_{name}" for name in INTAKE_DETAILS))},
    length_of_stay_days double, length_of_stay_hours double, length_of_stay_bin string, change_kind string,
    {_MATCH_KEY_SCHEMA}
"""
_INTAKE_SCHEMA = (
    f"intake_row bigint, {string_fields_ddl(INTAKE_COLUMNS)}, {_MATCH_KEY_SCHEMA}"
)


class StayTable:
    """The stay table stored at ``path``, along with the intake history needed to match later outcomes.

    A batch is complete once its stays are committed. An interrupted batch is recomputed from the preceding
    batches, so no rows are lost or duplicated. Rows are stored with their trimmed ID and parsed timestamp,
    bucketed by ID and sorted by time, so a batch reads only the buckets containing its animals.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.stays = ChangeLog(spark, f"{path}/stays", _STAY_SCHEMA, ["outcome_row"])
        self.intakes = ChangeLog(
            spark, f"{path}/intakes", _INTAKE_SCHEMA, ["intake_row"]
        )
        last_batch = self.stays.last_batch()
        buckets = int(
            self.stays.note(last_batch)
            if last_batch >= 0
            else spark.conf.get(BUCKETS_SETTING, str(BUCKETS))
        )
        self.layout = self.stays.layout = self.intakes.layout = BucketLayout(
            "match_id", buckets, ["match_time"]
        )

    def apply(self, batch_id: int, outcomes: DataFrame, intakes: DataFrame) -> None:
        """Insert new outcomes and update stored ones for which a new intake is a better match.

        Matching covers only the recent history of animals in the batch, and only changed rows are
        written. Batches that are already committed are skipped.
        """
        if batch_id <= self.stays.last_batch():
            return
        pending = outcomes.select(*_OUTCOME_RECORD).withColumns(
            {
                "change_kind": lit("inserted"),
                "_matched_before": lit(None).cast("bigint"),
            }
        )
        candidates = intakes.select(*_INTAKE_RECORD)
        self.intakes.upsert(batch_id, _with_match_keys(candidates))
        with short_lived_scratch(self.spark):
            if batch_id > 0:
                affected_stays, stored_intakes = self._affected_history(
                    batch_id, outcomes, intakes
                )
                pending, candidates = pending.unionByName(
                    affected_stays
                ), candidates.unionByName(stored_intakes)
            changed = match_intakes(pending, candidates).filter(
                "change_kind = 'inserted' OR intake_row IS DISTINCT FROM _matched_before"
            )
            self.stays.upsert(
                batch_id,
                _with_match_keys(changed.drop("_matched_before")),
                note=str(self.layout.buckets),
            )

    def load_received(
        self, outcomes: DataFrame, intakes: DataFrame, before: str | None = None
    ) -> None:
        """Load records not yet in the table, optionally limited to those received ``before`` a cutoff time.

        New records are identified by row number rather than timestamp, so the load is idempotent and files
        can arrive in any order.
        """
        batch_id = self.stays.last_batch() + 1
        before_cutoff = (
            col("received_at") < lit(before).cast("timestamp_ntz")
            if before
            else lit(True)
        )
        sources = {
            self.stays: outcomes.filter(before_cutoff),
            self.intakes: intakes.filter(before_cutoff),
        }
        if batch_id == 0:
            self.apply(batch_id, *sources.values())
            return

        def find_new_keys(log: ChangeLog) -> LookupTable:
            stored = log.versions(before=batch_id).select(*log.key)
            return LookupTable.build(
                sources[log].select(*log.key).join(stored, list(log.key), "left_anti"),
                log.key,
            )

        with short_lived_scratch(self.spark):
            new_keys = parallel_map(self.spark, find_new_keys, sources)
            if any(keys.size for keys in new_keys):
                self.apply(
                    batch_id,
                    *(
                        keys.join(df, "inner")
                        for keys, df in zip(new_keys, sources.values())
                    ),
                )

    def current(self) -> DataFrame:
        """Return each outcome with its best match; ``change_kind`` shows how the latest refresh affected it.

        Only rematched outcomes have multiple versions, so a lookup deduplicates them without sorting the table.
        """
        versions = self.stays.versions()
        last_batch = self.stays.last_batch()
        if last_batch > 0:
            updates = versions.filter("change_kind = 'updated'").groupBy("outcome_row")
            latest_updates = LookupTable.build(
                updates.agg(F.max(BATCH).alias("_newest")), ["outcome_row"]
            )
            versions = (
                latest_updates.join(versions)
                .filter(col(BATCH) == coalesce("_newest", BATCH))
                .drop("_newest")
            )
        change_kind = when(
            col(BATCH) == max(last_batch, 1), col("change_kind")
        ).otherwise("unchanged")
        return versions.withColumn("change_kind", change_kind).drop(
            BATCH, "match_id", "match_time"
        )

    def _affected_history(
        self, batch_id: int, outcomes: DataFrame, intakes: DataFrame
    ) -> list[DataFrame]:
        """Return the stored stays that a new intake may affect and the stored intakes that may still match.

        Nothing before an animal's earliest new record can change, and only its latest intake up to that point
        can match. Even for a hot key, this limits the history to the time range relevant to the batch.
        """
        match_time = col("match_time")
        outcome_keys = _with_match_keys(outcomes).select(
            "match_id", match_time, lit(None).alias("_admitted")
        )
        earliest_times = (
            outcome_keys.union(
                _with_match_keys(intakes).select("match_id", match_time, match_time)
            )
            .groupBy("match_id")
            .agg(
                F.min(match_time).alias("_first_record"),
                F.min("_admitted").alias("_admitted"),
            )
        )
        affected_ids = LookupTable.build(earliest_times, ["match_id"])
        bucket = self.layout.bucket()
        buckets, new_intake_buckets, min_intake_time = affected_ids.table.agg(
            collect_set(bucket),
            collect_set(when(isnotnull("_admitted"), bucket)),
            F.min("_admitted").cast("string"),
        ).first()

        def load_affected_stays() -> DataFrame:
            stored = self.stays.versions(batch_id, new_intake_buckets)
            recent = stored.filter(
                match_time >= lit(min_intake_time).cast("timestamp_ntz")
            )
            stays = self.stays.latest(
                affected_ids.join(recent, "inner").filter(
                    match_time >= col("_admitted")
                )
            )
            tracking_cols = [
                lit("updated").alias("change_kind"),
                col("intake_row").alias("_matched_before"),
            ]
            return materialize(
                stays.select(*_OUTCOME_RECORD, *tracking_cols), "reopened"
            )

        def load_candidate_intakes() -> DataFrame:
            dedup_key = when(match_time > col("_first_record"), col("intake_row"))
            keyed = affected_ids.join(
                self.intakes.versions(batch_id, buckets), "inner"
            ).withColumn("_group", dedup_key)
            latest = first_per_group(
                keyed, ["match_id", "_group"], [match_time.desc(), desc("intake_row")]
            )
            return materialize(latest.select(*_INTAKE_RECORD), "open-intakes")

        return run_concurrently(self.spark, load_affected_stays, load_candidate_intakes)


def _with_match_keys(records: DataFrame) -> DataFrame:
    return records.withColumns({"match_id": trimmed_id(), "match_time": record_time()})
