"""Stored tables that grow with every batch of exports: tracker history and validation results."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.operators.current import (
    COHORT_CELL_KEY,
    TRACKER_ATTRIBUTES,
    cohort_consistency_violations,
    tracker_dimension_history,
)
from cohortlens.sources.tables import CurrentTable, VersionedTable

TRACKER: tuple[str, ...] = ("os", "tracker")
EXPORT_DAY = "export_day"

VIOLATION_COLUMNS: tuple[str, ...] = (*COHORT_CELL_KEY, "rule")


class TrackerHistory:
    """The versions of every tracker's attributes, kept at ``root`` and extended batch by batch.

    Beside the versions lies a log of when each tracker was seen with which
    attributes, by day of export. A batch only needs the log from its own
    first day on: what came before is told by the versions, since nothing new
    can fall between them. So batches in order read next to nothing, while a
    batch that arrives late splits the versions it belongs into. Merging the
    batches in any order, or one of them twice, gives the same history.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = f"{root.rstrip('/')}/log"
        self.versions = VersionedTable(spark, f"{root.rstrip('/')}/versions")

    def merge(self, cohort_batch: DataFrame) -> None:
        """Add a batch of cohort export rows, tagged with ``os``."""
        seen = cohort_batch.select(*TRACKER, *TRACKER_ATTRIBUTES, "exported_at")
        batch = f"{self.log}/batch={uuid.uuid4().hex}"
        day = F.floor(F.unix_micros("exported_at") / F.lit(86_400_000_000)).cast("int")
        seen.withColumn(EXPORT_DAY, day).write.partitionBy(EXPORT_DAY).parquet(batch)
        read = self.spark.read.schema(T.StructType([*seen.schema.fields, T.StructField(EXPORT_DAY, T.IntegerType())]))
        added = read.parquet(batch)
        known = self.versions.read()
        if known is None:
            history = tracker_dimension_history(added.select(*seen.columns))
        else:
            since = added.groupBy(*TRACKER).agg(F.min("exported_at").alias("_since"))
            first_day = added.agg(F.min(EXPORT_DAY)).first()[0]
            if first_day is None:
                return
            log = read.parquet(self.log)
            later = log.where(F.col(EXPORT_DAY) >= first_day).join(since, list(TRACKER)).where("exported_at >= _since")
            earlier = known.withColumn("exported_at", F.col("valid_from")).join(since, list(TRACKER)).where("exported_at < _since")
            changed = tracker_dimension_history(later.select(*seen.columns).unionByName(earlier.select(*seen.columns)))
            history = changed.unionByName(known.join(since, list(TRACKER), "left_anti").select(*changed.columns))
        self.versions.write_next(history)

    def read(self) -> DataFrame:
        """All versions, with the period each was valid; a batch must have been merged."""
        return self.versions.read()


def violations_table(spark: SparkSession, root: str) -> CurrentTable:
    """The validation table at ``root``: broken rules per cell of the current cohort table."""
    return CurrentTable(spark, root, VIOLATION_COLUMNS, VIOLATION_COLUMNS)


def record_violations(
    current_cohorts: DataFrame, table: CurrentTable, dates: Collection[dt.date] | None = None
) -> DataFrame:
    """Check the current cohort rows and store what breaks a rule; returns the whole table.

    With ``dates`` only cohorts of these install dates are checked. The result
    replaces what the table had of them, so a rerun changes nothing and a
    violation that has been corrected disappears.
    """
    rows = current_cohorts if dates is None else current_cohorts.where(F.col("date").isin(list(dates)))
    table.replace(cohort_consistency_violations(rows), dates)
    return table.read()
