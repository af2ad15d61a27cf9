"""Continuous ingestion of the exports with Structured Streaming.

Exports land as Parquet files in a landing folder. Each stream picks up new
files, validates rows as the batch loader does, and merges them into a
current table in ``foreachBatch``. Merges keep the latest export per key, so
they are idempotent and order-independent: a batch replayed after a restart,
or an older export arriving late, leaves the table as it should be. Progress
is tracked in the stream's checkpoint folder, so a restart resumes where the
last committed batch ended.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortlens.config import ANDROID, DEFAULT_CONFIG, IOS, ReportConfig
from cohortlens.functions.columns import parse_date, seconds_between_due_and_export
from cohortlens.plans.weekly import ReportRefresher, cohort_table, refreshed_report_table, spend_table
from cohortlens.session import new_work_dir
from cohortlens.sources import validate
from cohortlens.sources.exports import COHORT_EXPORT_SCHEMA, SPEND_EXPORT_SCHEMA


@dataclass(frozen=True)
class LandingFiles:
    """Where exports land and which names belong to which export.

    An export is a file or, as Spark writes it, a folder of files.
    """

    folder: str
    cohort_ios_glob: str = "cohort_ios*.parquet"
    cohort_android_glob: str = "cohort_android*.parquet"
    ad_spend_glob: str = "ad_spend*.parquet"
    max_files_per_trigger: int | None = None


def _stream(spark: SparkSession, landing: LandingFiles, glob: str, schema) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if landing.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", landing.max_files_per_trigger)
    return reader.parquet(f"{landing.folder.rstrip('/')}/{glob}")


def cohort_stream(spark: SparkSession, landing: LandingFiles) -> DataFrame:
    """Both platforms' cohort export rows as one stream, tagged with ``os``."""
    ios = _stream(spark, landing, landing.cohort_ios_glob, COHORT_EXPORT_SCHEMA).withColumn("os", F.lit(IOS))
    android = _stream(spark, landing, landing.cohort_android_glob, COHORT_EXPORT_SCHEMA).withColumn(
        "os", F.lit(ANDROID)
    )
    return ios.unionByName(android)


def spend_stream(spark: SparkSession, landing: LandingFiles) -> DataFrame:
    return _stream(spark, landing, landing.ad_spend_glob, SPEND_EXPORT_SCHEMA)


def _append_quarantine(rows: DataFrame, path: str, epoch_id: int) -> None:
    """Write a batch's rejected rows under its epoch, replacing a replayed attempt."""
    rows.write.mode("overwrite").parquet(f"{path}/epoch={epoch_id:010d}")


def _stored(batch: DataFrame) -> DataFrame:
    """A batch as a stored table: it is computed once, and each use reads only the columns it needs."""
    spark = batch.sparkSession
    path = new_work_dir(spark, "stream-batch")
    batch.write.parquet(path)
    return spark.read.schema(batch.schema).parquet(path)


def start_cohort_upsert(
    spark: SparkSession,
    landing: LandingFiles,
    table_root: str,
    quarantine_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream cohort exports into the current cohort table, quarantining bad rows."""
    table = cohort_table(spark, table_root)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        tagged = _stored(validate.tag_cohort_rows(batch))
        _append_quarantine(
            tagged.where(F.col("reason").isNotNull()).select(*validate.COHORT_QUARANTINE_COLUMNS),
            quarantine_root,
            epoch_id,
        )
        table.merge(tagged.where(F.col("reason").isNull()).select(*validate.COHORT_TABLE_COLUMNS))

    writer = cohort_stream(spark, landing).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_spend_upsert(
    spark: SparkSession,
    landing: LandingFiles,
    table_root: str,
    quarantine_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream the spend export into the current spend table, quarantining bad rows."""
    table = spend_table(spark, table_root)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        tagged = _stored(validate.tag_spend_rows(batch))
        _append_quarantine(
            tagged.where(F.col("reason").isNotNull()).select(*validate.SPEND_QUARANTINE_COLUMNS),
            quarantine_root,
            epoch_id,
        )
        table.merge(tagged.where(F.col("reason").isNull()).select(*validate.SPEND_TABLE_COLUMNS))

    writer = spend_stream(spark, landing).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_report_stream(
    spark: SparkSession,
    landing: LandingFiles,
    countries: DataFrame,
    root: str,
    checkpoint: str,
    cfg: ReportConfig = DEFAULT_CONFIG,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the campaign report current while cohort and spend exports stream in.

    Cohort and spend rows travel in one stream (a union tagged by ``kind``),
    so one ``foreachBatch`` applies both sides of a batch together: merge
    into the current tables, recompute the install dates touched, replace
    those of the report.
    """
    refresher = ReportRefresher(spark, root, countries, cfg)
    cohorts = cohort_stream(spark, landing).withColumn("kind", F.lit("cohort"))
    spend = spend_stream(spark, landing).withColumn("kind", F.lit("spend"))
    both = cohorts.unionByName(spend, allowMissingColumns=True)
    cohort_cols = [f.name for f in COHORT_EXPORT_SCHEMA.fields] + ["os"]
    spend_cols = [f.name for f in SPEND_EXPORT_SCHEMA.fields]

    def apply(batch: DataFrame, epoch_id: int) -> None:
        rows = _stored(batch)
        refresher.refresh(
            rows.where(F.col("kind") == "cohort").select(*cohort_cols),
            rows.where(F.col("kind") == "spend").select(*spend_cols),
        )

    writer = both.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def report_table(spark: SparkSession, root: str) -> DataFrame:
    """The report that a report stream with state at ``root`` keeps current."""
    return refreshed_report_table(spark, root).read()


def export_volume_stream(spark: SparkSession, landing: LandingFiles, grace_hours: int = 48) -> DataFrame:
    """Rows and late rows per export and UTC clock hour of export time.

    No watermark: every row counts, however late it arrives; the state holds
    one row per export and hour.
    """
    cohorts = cohort_stream(spark, landing).select(
        F.when(F.col("os") == IOS, F.lit("cohort_ios")).otherwise(F.lit("cohort_android")).alias("export"),
        "exported_at",
        parse_date("date").alias("_date"),
        F.col("days_after_install").alias("_age"),
    )
    spend = spend_stream(spark, landing).select(
        F.lit("ad_spend").alias("export"),
        "exported_at",
        parse_date("date").alias("_date"),
        F.lit(0).cast("long").alias("_age"),
    )
    rows = cohorts.unionByName(spend)
    delay = seconds_between_due_and_export("_date", "_age", "exported_at")
    late = F.coalesce(delay > F.lit(grace_hours * 3_600_000_000), F.lit(False))
    return rows.groupBy("export", F.window("exported_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(late, F.lit(1)).otherwise(F.lit(0))).cast("long").alias("late_rows"),
    ).select(
        "export",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "rows",
        "late_rows",
    )


def start_export_volume(
    spark: SparkSession, landing: LandingFiles, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain the hourly export volume table; each batch rewrites the (small) result."""

    def apply(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    writer = (
        export_volume_stream(spark, landing)
        .writeStream.outputMode("complete")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()
