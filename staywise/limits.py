"""Size limits on fitted state held in one process. Each is a session config and raises rather than truncates."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from staywise.sources.scratch import ResultTooLargeError, collect_bounded


class Limit(NamedTuple):
    """A size limit defined by its Spark config key, default value and a description of what it counts."""

    setting: str
    default: int
    what: str

    def of(self, spark: SparkSession) -> int:
        """Return the limit configured for the session, or the default if unset."""
        return int(spark.conf.get(self.setting, str(self.default)))

    def check(self, spark: SparkSession, size: int) -> None:
        """Raise ``ResultTooLargeError``, naming the config key to increase, if ``size`` exceeds the limit."""
        if size > self.of(spark):
            raise ResultTooLargeError(
                f"{size} {self.what} are more than {self.setting} allows ({self.of(spark)})"
            )

    def collect(self, df: DataFrame) -> list[Row]:
        """Collect all rows to the driver, raising an error if the row count exceeds the limit."""
        return collect_bounded(
            df, self.of(df.sparkSession), f"{self.what}, limited by {self.setting}"
        )


MAX_LEVELS = Limit("spark.staywise.maxLevels", 1_000_000, "levels to one-hot encode")
# The covariance matrix requires 8 * width^2 bytes.
MAX_PCA_WIDTH = Limit(
    "spark.staywise.maxPcaWidth", 10_000, "columns for principal components"
)
MAX_FOREST_BYTES = Limit(
    "spark.staywise.maxForestBytes",
    512 << 20,
    "bytes of trees for every scoring task to read",
)
