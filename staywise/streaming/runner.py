"""Helpers for running Structured Streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
) -> None:
    """Run a streaming query until it has processed all currently available input.

    Without a watermark, state grows with the number of keys, so it is stored in RocksDB rather than on the heap,
    unless the session already configures a state store provider. The query copies the session config at startup.
    """
    has_configured_provider = (
        spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is not None
    )
    if not has_configured_provider:
        spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        if not has_configured_provider:
            spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
    query.awaitTermination()


def append_to_table(stream_df: DataFrame, output_path: str) -> DataFrame:
    """Append a stream exactly once to the Parquet table ``output_path/table`` and return that table."""
    spark = stream_df.sparkSession
    table_path = f"{output_path}/table"
    run_available_now(
        spark,
        stream_df.writeStream.format("parquet").option("path", table_path),
        f"{output_path}/checkpoint",
    )
    return spark.read.schema(stream_df.schema).parquet(table_path)
