"""Jobs: the weekly report, validated loads, current tables and refreshes.

These functions run Spark actions (they write outputs); everything they
compute is defined by the lazy stages of ``ReportPipeline`` and the
operators.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import ANDROID, DEFAULT_CONFIG, IOS, ReportConfig
from cohortlens.operators.current import (
    COHORT_CELL_KEY,
    COHORT_CURRENT_COLUMNS,
    SPEND_CURRENT_COLUMNS,
    SPEND_KEY,
    current_cohorts,
    current_spend,
)
from cohortlens.operators.reports import CAMPAIGN_REPORT_COLUMNS, PUBLISHER_REPORT_COLUMNS
from cohortlens.plans.pipeline import ReportPipeline
from cohortlens.session import new_work_dir
from cohortlens.sources import validate
from cohortlens.sources.exports import (
    ExportLocations,
    RawExports,
    read_cohort_export,
    read_spend_export,
    union_platforms,
)
from cohortlens.sources.tables import (
    CurrentTable,
    VersionedTable,
    list_children,
    path_exists,
    replace_output,
)

# Published output names of the weekly job.
CAMPAIGN_OUTPUT = "sort by date"
PUBLISHER_OUTPUT = "sorted with pubs"
DATES_OUTPUT = "dates"

# Keep text exactly as it is when an output is written as CSV.
CSV_TEXT_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _output_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def publish_weekly_report(
    spark: SparkSession,
    locations: ExportLocations,
    output_root: str,
    cfg: ReportConfig = DEFAULT_CONFIG,
    format: str = "parquet",
) -> dict[str, str]:
    """Run the weekly report and publish its three outputs under ``output_root``.

    'sort by date' (campaign report) and 'sorted with pubs' (publisher
    report) are partitioned by install date; 'dates' holds the date range.
    Each output replaces any earlier one as a whole; adaptive execution
    rebalances rows by install date, so small dates share few files and a
    very large date is split over several tasks. The joined rows are
    aggregated once, at publisher grain; the campaign report is rolled up
    from that small partial instead of re-reading the exports.
    """
    pipe = ReportPipeline.from_locations(spark, locations, cfg)
    partial = pipe.publisher_partial().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        campaign, publisher = pipe.reports_from_partial(partial)
        options = CSV_TEXT_OPTIONS if format == "csv" else None
        paths = {
            CAMPAIGN_OUTPUT: _output_path(output_root, CAMPAIGN_OUTPUT),
            PUBLISHER_OUTPUT: _output_path(output_root, PUBLISHER_OUTPUT),
            DATES_OUTPUT: _output_path(output_root, DATES_OUTPUT),
        }
        replace_output(
            campaign.hint("rebalance", "date").sortWithinPartitions("date", "network", "os", "country", "campaign_uni"),
            paths[CAMPAIGN_OUTPUT],
            format,
            ["date"],
            options,
        )
        replace_output(
            publisher.hint("rebalance", "date").sortWithinPartitions(
                "date", "network", "os", "country", "campaign_uni", "adgroup"
            ),
            paths[PUBLISHER_OUTPUT],
            format,
            ["date"],
            options,
        )
        replace_output(pipe.date_range.coalesce(1), paths[DATES_OUTPUT], format, (), options)
    finally:
        partial.unpersist()
    return paths


def read_published(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    format: str = "parquet",
    like: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Read a published output back with its columns in published order.

    An output without rows has no file to tell its schema; only then is
    ``like`` called for a table that has it.
    """
    if like is not None and not any("=" in name or name.startswith("part-") for name in list_children(spark, path)):
        return spark.createDataFrame([], like().schema).select(*columns)
    reader = spark.read.format(format)
    if format == "csv":
        reader = reader.options(**CSV_TEXT_OPTIONS).option("inferSchema", "true")
    return reader.load(path).select(*columns)


def weekly_video_report(
    spark: SparkSession,
    locations: ExportLocations,
    output_root: str,
    cfg: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """The whole weekly job; returns the published campaign report."""
    paths = publish_weekly_report(spark, locations, output_root, cfg)
    return read_published(
        spark,
        paths[CAMPAIGN_OUTPUT],
        CAMPAIGN_REPORT_COLUMNS,
        like=lambda: ReportPipeline.from_locations(spark, locations, cfg).campaign_report,
    )


def report_publish(
    spark: SparkSession,
    locations: ExportLocations,
    output_root: str,
    cfg: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Publish the three outputs and return (output, rows written) per output."""
    paths = publish_weekly_report(spark, locations, output_root, cfg)
    columns = {
        CAMPAIGN_OUTPUT: CAMPAIGN_REPORT_COLUMNS,
        PUBLISHER_OUTPUT: PUBLISHER_REPORT_COLUMNS,
        DATES_OUTPUT: ("date_start", "date_end"),
    }
    pipe = ReportPipeline.from_locations(spark, locations, cfg)
    like = {
        CAMPAIGN_OUTPUT: lambda: pipe.campaign_report,
        PUBLISHER_OUTPUT: lambda: pipe.publisher_report,
        DATES_OUTPUT: lambda: pipe.date_range,
    }
    counts = None
    for name, path in paths.items():
        part = read_published(spark, path, columns[name], like=like[name]).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("output"), F.col("rows").cast("long")
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts


# --- period reports ----------------------------------------------------------


def date_text_in(start: str, end: str) -> F.Column:
    """Text prefilter: yyyy-MM-dd text of a date in [start, end] sorts between them.

    The parser accepts only exact yyyy-MM-dd text, so the filter keeps every
    row whose parsed date is in the period and lets Parquet skip row groups.
    """
    return (F.col("date") >= F.lit(start)) & (F.col("date") <= F.lit(end))


def campaign_report_for_period(
    spark: SparkSession,
    locations: ExportLocations,
    start_date: str | dt.date,
    end_date: str | dt.date,
    cfg: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """The campaign report for install dates in [start_date, end_date], inclusive.

    Both exports are cut to the period before the join; rows of other dates
    cannot match a row of the period, so the result equals the full report
    restricted to the period.
    """
    start, end = str(start_date), str(end_date)
    pipe = ReportPipeline.from_locations(spark, locations, cfg)
    in_period = (F.col("date") >= F.lit(start).cast("date")) & (F.col("date") <= F.lit(end).cast("date"))
    raw = RawExports(
        cohorts=pipe.raw.cohorts.where(date_text_in(start, end)),
        spend=pipe.raw.spend.where(date_text_in(start, end)),
        countries=pipe.raw.countries,
    )
    period = ReportPipeline(raw, cfg)
    return period.campaign_report.where(in_period)


# --- validated loads and current tables --------------------------------------


def load_cohorts(
    spark: SparkSession, locations: ExportLocations, destination: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Validate both cohort exports; write and return (cohort table, quarantine)."""
    raw = union_platforms(
        read_cohort_export(spark, locations.cohort_ios, IOS, locations.format),
        read_cohort_export(spark, locations.cohort_android, ANDROID, locations.format),
    )
    dest = destination or new_work_dir(spark, "cohort-load")
    return validate.load_cohort_exports(spark, raw, dest)


def load_spend(
    spark: SparkSession, locations: ExportLocations, destination: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Validate the spend export; write and return (spend table, quarantine)."""
    raw = read_spend_export(spark, locations.ad_spend, locations.format)
    dest = destination or new_work_dir(spark, "spend-load")
    return validate.load_spend_export(spark, raw, dest)


def cohort_table(spark: SparkSession, root: str) -> CurrentTable:
    """The current cohort table stored at ``root``: one row per cohort cell and age."""
    return CurrentTable(spark, root, COHORT_CELL_KEY, COHORT_CURRENT_COLUMNS)


def spend_table(spark: SparkSession, root: str) -> CurrentTable:
    """The current spend table stored at ``root``: one row per spend key."""
    return CurrentTable(spark, root, SPEND_KEY, SPEND_CURRENT_COLUMNS)


def upsert_cohort_exports(
    spark: SparkSession, locations: ExportLocations, table_root: str | None = None
) -> DataFrame:
    """Merge both platform exports, as one batch, into the current cohort table."""
    table = cohort_table(spark, table_root or new_work_dir(spark, "current-cohorts"))
    raw = union_platforms(
        read_cohort_export(spark, locations.cohort_ios, IOS, locations.format),
        read_cohort_export(spark, locations.cohort_android, ANDROID, locations.format),
    )
    table.merge(validate.valid_cohort_rows(raw))
    return table.read()


def upsert_spend_export(
    spark: SparkSession, locations: ExportLocations, table_root: str | None = None
) -> DataFrame:
    """Merge the spend export into the current spend table."""
    table = spend_table(spark, table_root or new_work_dir(spark, "current-spend"))
    table.merge(validate.valid_spend_rows(read_spend_export(spark, locations.ad_spend, locations.format)))
    return table.read()


def latest_pipeline_from_tables(
    cohorts: DataFrame,
    spend: DataFrame,
    countries: DataFrame,
    cfg: ReportConfig = DEFAULT_CONFIG,
) -> ReportPipeline:
    """The report pipeline over current tables instead of raw exports."""
    return ReportPipeline(RawExports(cohorts, spend, countries), cfg)


def latest_pipeline(
    spark: SparkSession, locations: ExportLocations, cfg: ReportConfig = DEFAULT_CONFIG
) -> ReportPipeline:
    """Report pipeline over the current rows of the exports, found on the way; nothing is stored."""
    raw = ReportPipeline.from_locations(spark, locations, cfg).raw
    cohorts = current_cohorts(validate.valid_cohort_rows(raw.cohorts))
    spend = current_spend(validate.valid_spend_rows(raw.spend))
    return latest_pipeline_from_tables(cohorts, spend, raw.countries, cfg)


# --- incremental refresh -----------------------------------------------------

REFRESH_COLUMNS: tuple[str, ...] = (
    "date",
    "network",
    "os",
    "country",
    "campaign_uni",
    "cost",
    "installs",
    "d1_arpu",
    "d3_arpu",
    "d7_arpu",
    "d180_arpu",
    "cohort_day_0",
    "cohort_day_3",
    "cohort_day_7",
    "d1_net_revenue",
    "d3_net_revenue",
    "d7_net_revenue",
    "average_cpi",
    "average_ecpi_check",
)


def refreshed_report_table(spark: SparkSession, root: str) -> CurrentTable:
    """The report that a ``ReportRefresher`` at ``root`` keeps current."""
    return CurrentTable(spark, f"{root.rstrip('/')}/report", REFRESH_COLUMNS[:5], REFRESH_COLUMNS)


class ReportRefresher:
    """Keeps a published campaign report current as export batches arrive.

    State lives under ``root``: the current cohort and spend tables, the
    published report (kept by install date) and a progress log of the newest
    export time applied so far. A refresh merges the batch into the current
    tables, recomputes only the install dates the batch touches, and replaces
    just those; a date left without report rows disappears. Re-running a
    batch changes nothing.
    A change of the country mapping needs a full rebuild (a fresh root).
    """

    def __init__(self, spark: SparkSession, root: str, countries: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG):
        self.spark = spark
        self.root = root.rstrip("/")
        self.countries = countries
        self.cfg = cfg
        self.cohorts = cohort_table(spark, f"{self.root}/current_cohorts")
        self.spend = spend_table(spark, f"{self.root}/current_spend")
        self.published = refreshed_report_table(spark, self.root)
        self.progress = VersionedTable(spark, f"{self.root}/progress")

    def refresh(self, cohort_batch: DataFrame, spend_batch: DataFrame) -> None:
        """Apply one batch of raw export rows (cohort rows tagged with ``os``)."""
        cohorts = validate.valid_cohort_rows(cohort_batch).select(*COHORT_CURRENT_COLUMNS)
        spend = validate.valid_spend_rows(spend_batch).select(*SPEND_CURRENT_COLUMNS)
        dates = self.cohorts.merge(cohorts) | self.spend.merge(spend)
        if not dates and self.published.exists():
            return
        pipe = latest_pipeline_from_tables(self.cohorts.read(dates), self.spend.read(dates), self.countries, self.cfg)
        self.published.replace(pipe.campaign_report.select(*REFRESH_COLUMNS), dates)
        applied = cohorts.select("exported_at").unionByName(spend.select("exported_at"))
        before = self.last_exported_at()
        if before is not None:
            applied = applied.unionByName(before.select(F.col("last_exported_at").alias("exported_at")))
        self.progress.write_next(applied.agg(F.max("exported_at").alias("last_exported_at")).coalesce(1))

    def last_exported_at(self) -> DataFrame | None:
        """Newest export time applied so far, for a restart to resume after."""
        return self.progress.read()

    def report(self) -> DataFrame:
        return self.published.read()


EXPORT_MONTH = "_export_month"


def _stage_by_export_month(df: DataFrame, path: str) -> list[str]:
    """Write ``df`` once, partitioned by calendar month of ``exported_at``; return its months.

    Rows without an export time form a batch of their own, which comes last.
    """
    df.withColumn(EXPORT_MONTH, F.date_format("exported_at", "yyyy-MM")).write.partitionBy(EXPORT_MONTH).parquet(
        path
    )
    prefix = f"{EXPORT_MONTH}="
    return [
        name[len(prefix):]
        for name in list_children(df.sparkSession, path)
        if name.startswith(prefix)
    ]


def _month_batch(spark: SparkSession, path: str, month: str, like: DataFrame) -> DataFrame:
    """The staged rows of one export month, or no rows when the month has none."""
    folder = f"{path}/{EXPORT_MONTH}={month}"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], like.schema)
    return spark.read.schema(like.schema).parquet(folder)


def replay_exports(
    spark: SparkSession,
    locations: ExportLocations,
    root: str | None = None,
    cfg: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Feed the exports to a ``ReportRefresher`` month by month of export time.

    This is how a backfill runs: each calendar month of ``exported_at`` is
    one batch, in arrival order. The exports are first written once,
    partitioned by export month, so each batch reads only its own month
    instead of scanning the whole exports again. Returns the refreshed
    report.
    """
    raw = ReportPipeline.from_locations(spark, locations, cfg).raw
    root = root or new_work_dir(spark, "report-refresh")
    refresher = ReportRefresher(spark, root, raw.countries, cfg)
    cohort_path, spend_path = f"{root}/batches/cohorts", f"{root}/batches/spend"
    months = sorted(
        set(_stage_by_export_month(raw.cohorts, cohort_path)) | set(_stage_by_export_month(raw.spend, spend_path))
    )
    for m in months:
        refresher.refresh(
            _month_batch(spark, cohort_path, m, raw.cohorts),
            _month_batch(spark, spend_path, m, raw.spend),
        )
    return refresher.report()
