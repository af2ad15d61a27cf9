"""Named queries over a folder of exports.

Each function takes a SparkSession and the folder holding the exports
(``cohort_ios``, ``cohort_android``, ``ad_spend`` and ``country_map`` as
Parquet) and returns a lazy DataFrame with the query's published columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, VUNGLE, ReportConfig
from cohortlens.operators import (
    analytics,
    approx,
    as_of,
    audit,
    completeness,
    current,
    decisions,
    models,
    reports,
)
from cohortlens.operators.conform import CONFORMED_COHORT_COLUMNS
from cohortlens.operators.joins import JOINED_COLUMNS
from cohortlens.operators.measures import DECISION_COLUMNS, MEASURE_COLUMNS
from cohortlens.plans import backfill, history, weekly
from cohortlens.plans.pipeline import ReportPipeline
from cohortlens.session import new_work_dir
from cohortlens.sources import validate
from cohortlens.sources.exports import ExportLocations

MEASURED_COLUMNS: tuple[str, ...] = (
    "date",
    "network",
    "os",
    "country",
    "campaign_uni",
    "adgroup",
    "tracker",
    "days_after_install",
    "cohort_size",
    "cost",
    "installs",
    "spend_cpi",
) + MEASURE_COLUMNS

DECIDED_COLUMNS: tuple[str, ...] = (
    "date",
    "network",
    "os",
    "country",
    "campaign_uni",
    "adgroup",
    "tracker",
    "days_after_install",
    "cohort_size",
) + DECISION_COLUMNS


def pipeline(spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT_CONFIG) -> ReportPipeline:
    return ReportPipeline.from_folder(spark, folder, cfg)


def cohort_conform(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort rows of both platforms, tagged, dated, excluded, zero filled, with campaign_uni."""
    return pipeline(spark, folder).cohorts.select(*CONFORMED_COHORT_COLUMNS)


def spend_conform(spark: SparkSession, folder: str) -> DataFrame:
    """Spend rows with network, country code, normalized OS, parsed date and spend_cpi."""
    return pipeline(spark, folder).spend


def cohort_spend_join(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer match of conformed cohort and spend rows."""
    return pipeline(spark, folder).matched.select(*JOINED_COLUMNS)


def cohort_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Milestone counts, net revenue and per-row ARPU on every joined row."""
    return pipeline(spark, folder).measured.select(*MEASURED_COLUMNS)


def cohort_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Keep-or-pause flags and bucket on every joined row."""
    return pipeline(spark, folder).decided.select(*DECIDED_COLUMNS)


def campaign_report(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly campaign report."""
    return pipeline(spark, folder).campaign_report


def publisher_report(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly publisher report."""
    return pipeline(spark, folder).publisher_report


def install_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """First and last install date of the report's cohort rows."""
    return pipeline(spark, folder).date_range


# --- views of the reports ----------------------------------------------------

ALL_CHANNELS_COLUMNS: tuple[str, ...] = (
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

SLICE_COLUMNS: tuple[str, ...] = (
    "date",
    "network",
    "os",
    "country",
    "campaign_uni",
    "cost",
    "installs",
    "cohort_day_0",
    "cohort_day_7",
    "d7_net_revenue",
    "d7_arpu",
    "d180_arpu",
    "average_cpi",
    "average_ecpi_check",
)


def all_video_channels_report(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign report rows of the four main video networks, null measures as 0."""
    report = pipeline(spark, folder).campaign_report.select(*ALL_CHANNELS_COLUMNS)
    return reports.all_video_channels(report)


def network_slice_report(spark: SparkSession, folder: str, network: str = VUNGLE) -> DataFrame:
    """One network's campaign report rows."""
    report = pipeline(spark, folder).campaign_report.select(*SLICE_COLUMNS)
    return reports.network_slice(report, network)


def campaign_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign report summed over dates per OS, network, campaign and country."""
    return reports.campaign_summary(pipeline(spark, folder).campaign_report)


def campaign_report_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """The campaign report in key order, numbered by position."""
    report = pipeline(spark, folder).campaign_report.select(
        "date",
        "network",
        "os",
        "country",
        "campaign_uni",
        "cost",
        "cohort_day_0",
        "d7_net_revenue",
        "d7_arpu",
        "average_cpi",
    )
    numbered = reports.number_in_order(report, reports.CAMPAIGN_KEYS, "position")
    return numbered.select("position", *report.columns).orderBy("position")


def campaign_report_for_period(
    spark: SparkSession, folder: str, start_date: str = "2018-07-14", end_date: str = "2018-07-21"
) -> DataFrame:
    """The campaign report for install dates in [start_date, end_date]."""
    return weekly.campaign_report_for_period(
        spark, ExportLocations.in_folder(folder), start_date, end_date
    )


def creative_report(spark: SparkSession, folder: str) -> DataFrame:
    """The publisher report cut by creative instead of adgroup."""
    return pipeline(spark, folder).creative_report


def install_count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.install_count_reconciliation(pipeline(spark, folder).campaign_report)


def roas_by_campaign(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.roas_by_campaign(pipeline(spark, folder).campaign_report)


def network_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.network_daily_summary(pipeline(spark, folder).campaign_report)


def rolling_7day_cpi(spark: SparkSession, folder: str) -> DataFrame:
    daily = analytics.network_daily_summary(pipeline(spark, folder).campaign_report)
    return analytics.rolling_7day_cpi(daily)


def country_performance(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.country_performance(pipeline(spark, folder).campaign_report)


def projected_ltv_by_campaign(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.projected_ltv_by_campaign(pipeline(spark, folder).campaign_report)


def network_week_over_week(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.network_week_over_week(pipeline(spark, folder).campaign_report)


def platform_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.platform_comparison(pipeline(spark, folder).campaign_report)


def top_publishers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_publishers_by_revenue(pipeline(spark, folder).publisher_report)


# --- joined, measured and decided rows --------------------------------------


def infinite_arpu_rows(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return analytics.infinite_arpu_rows(p.measured_cohorts, p.spend)


def unmatched_cohort_cells(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return analytics.unmatched_cohort_cells(p.measured_cohorts, p.spend)


def unmatched_spend(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.unmatched_spend(pipeline(spark, folder).matched)


def spend_without_installs(spark: SparkSession, folder: str) -> DataFrame:
    """Spend rows with cost but no installs, and their share of cost, per network and OS."""
    return analytics.spend_without_installs(pipeline(spark, folder).spend)


def bucket_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.bucket_summary(pipeline(spark, folder).decided)


def publisher_pause_list(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.publisher_pause_list(pipeline(spark, folder).decided)


def bid_headroom_list(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.bid_headroom_list(pipeline(spark, folder).decided)


def pause_changes_by_week(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.pause_changes_by_week(pipeline(spark, folder).decided)


def payback_day(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return analytics.payback_day(p.cohorts, p.spend)


# --- conformed cohort rows ---------------------------------------------------


def weekly_age_curve(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.weekly_age_curve(pipeline(spark, folder).cohorts)


def retention_curve(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.retention_curve(pipeline(spark, folder).cohorts)


def cumulative_arpu_curve(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cumulative_arpu_curve(pipeline(spark, folder).cohorts)


def payer_conversion_d7(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.payer_conversion_d7(pipeline(spark, folder).cohorts)


def engagement_by_age(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.engagement_by_age(pipeline(spark, folder).cohorts)


def tracker_report(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.tracker_report(pipeline(spark, folder).cohorts)


def cohort_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cohort_size_histogram(pipeline(spark, folder).cohorts)


def retention_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.retention_matrix(pipeline(spark, folder).cohorts)


# --- name and key checks -----------------------------------------------------


def network_check(spark: SparkSession, folder: str) -> DataFrame:
    return audit.network_check(pipeline(spark, folder).kept_cohorts)


def distinct_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return audit.distinct_key_counts(p.kept_cohorts, p.cohorts, p.spend)


def distinct_key_values(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return audit.distinct_key_values(p.kept_cohorts, p.cohorts, p.raw.spend)


def campaign_key_lists(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return audit.campaign_key_lists(p.cohorts, p.spend)


def campaign_match_check(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return audit.campaign_match_check(audit.campaign_key_lists(p.cohorts, p.spend))


def campaign_name_near_matches(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return audit.campaign_name_near_matches(p.cohorts, p.spend)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type and non-null count of every column of the four exports as given."""
    loc = ExportLocations.in_folder(folder)
    tables = {
        "cohort_ios": spark.read.parquet(loc.cohort_ios),
        "cohort_android": spark.read.parquet(loc.cohort_android),
        "ad_spend": spark.read.parquet(loc.ad_spend),
        "country_map": spark.read.parquet(loc.country_map),
    }
    return audit.column_profile(tables)


def duplicate_spend_keys(spark: SparkSession, folder: str) -> DataFrame:
    return audit.duplicate_spend_keys(pipeline(spark, folder).raw.spend)


def export_freshness(spark: SparkSession, folder: str) -> DataFrame:
    loc = ExportLocations.in_folder(folder)
    return audit.export_freshness(
        {
            "cohort_ios": spark.read.parquet(loc.cohort_ios),
            "cohort_android": spark.read.parquet(loc.cohort_android),
            "ad_spend": spark.read.parquet(loc.ad_spend),
        }
    )


def country_map_check(spark: SparkSession, folder: str) -> DataFrame:
    return audit.country_map_check(pipeline(spark, folder).raw.countries)


# --- validated loading and current tables -----------------------------------


def cohort_export_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load both cohort exports: valid rows to the cohort table, the rest to quarantine."""
    table, _ = weekly.load_cohorts(spark, ExportLocations.in_folder(folder))
    return table


def cohort_export_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort export rows that the load would reject, with the reason."""
    return validate.quarantined_cohort_rows(pipeline(spark, folder).raw.cohorts)


def spend_export_load(spark: SparkSession, folder: str) -> DataFrame:
    table, _ = weekly.load_spend(spark, ExportLocations.in_folder(folder))
    return table


def spend_export_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Spend export rows that the load would reject, with the reason."""
    return validate.quarantined_spend_rows(pipeline(spark, folder).raw.spend)


def _valid_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return validate.valid_cohort_rows(pipeline(spark, folder).raw.cohorts)


def _valid_spend(spark: SparkSession, folder: str) -> DataFrame:
    return validate.valid_spend_rows(pipeline(spark, folder).raw.spend)


def _current_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return current.current_cohorts(_valid_cohorts(spark, folder))


def _latest(spark: SparkSession, folder: str) -> ReportPipeline:
    """The report's stages over the current rows of the exports."""
    return weekly.latest_pipeline(spark, ExportLocations.in_folder(folder))


def cohort_latest_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the platform exports, batch by batch, into a current cohort table."""
    return weekly.upsert_cohort_exports(spark, ExportLocations.in_folder(folder))


def spend_latest_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the spend export into a current spend table."""
    return weekly.upsert_spend_export(spark, ExportLocations.in_folder(folder))


def campaign_report_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The campaign report over the current cohort and spend tables."""
    return _latest(spark, folder).campaign_report.select(*ALL_CHANNELS_COLUMNS)


def late_cohort_rows(spark: SparkSession, folder: str) -> DataFrame:
    return current.late_cohort_rows(_valid_cohorts(spark, folder))


def restated_cohort_rows(spark: SparkSession, folder: str) -> DataFrame:
    return current.restated_cohort_rows(_valid_cohorts(spark, folder))


def refund_audit(spark: SparkSession, folder: str) -> DataFrame:
    return current.refund_audit(_valid_cohorts(spark, folder))


def cohort_consistency_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Check the current cohort table and store the violations; returns the validation table."""
    table = history.violations_table(spark, new_work_dir(spark, "cohort-violations"))
    return history.record_violations(_current_cohorts(spark, folder), table)


def tracker_dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the exports into a history of tracker attributes; returns the history."""
    kept = history.TrackerHistory(spark, new_work_dir(spark, "tracker-history"))
    kept.merge(pipeline(spark, folder).raw.cohorts)
    return kept.read()


def spend_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return current.spend_anomalies(current.current_spend(_valid_spend(spark, folder)))


def spend_share_by_week(spark: SparkSession, folder: str) -> DataFrame:
    return current.spend_share_by_week(current.current_spend(_valid_spend(spark, folder)))


# --- over current rows: what changed, and what became of it --------------------


def weekly_report_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every weekly report as its readers saw it; returns the published reports."""
    root = new_work_dir(spark, "weekly-reports")
    return backfill.backfill_weekly_reports(spark, pipeline(spark, folder).raw, root)


def weekly_decision_changes(
    spark: SparkSession,
    folder: str,
    earlier_run: str = "2018-07-22 00:00",
    later_run: str = "2018-07-29 00:00",
) -> DataFrame:
    """Cohorts whose bucket changed between two runs (UTC)."""
    return backfill.weekly_decision_changes(pipeline(spark, folder).raw, earlier_run, later_run)


def report_revision_bridge(spark: SparkSession, folder: str, published_at: str = "2018-07-22 00:00") -> DataFrame:
    """Published, added, restated and current figures per date and network."""
    return as_of.report_revision_bridge(_valid_cohorts(spark, folder), _valid_spend(spark, folder), published_at)


def incomplete_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Cohorts that lack a daily row of their first week, with the revenue this hides."""
    return completeness.incomplete_cohorts(_current_cohorts(spark, folder))


def publisher_return(spark: SparkSession, folder: str) -> DataFrame:
    """Cost split over publishers by installs, and their day-7 return."""
    return reports.publisher_return(_latest(spark, folder).publisher_report)


def installs_after_pause(spark: SparkSession, folder: str) -> DataFrame:
    """What paused publishers still brought after the day their pause was called for."""
    return decisions.installs_after_pause(_latest(spark, folder).decided_cohorts)


# --- jobs ---------------------------------------------------------------------


def weekly_video_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole weekly job, publishing its outputs to a fresh folder of the shared work area."""
    return weekly.weekly_video_report(
        spark, ExportLocations.in_folder(folder), new_work_dir(spark, "weekly-report")
    )


def report_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the three outputs and account for the rows written."""
    return weekly.report_publish(
        spark, ExportLocations.in_folder(folder), new_work_dir(spark, "weekly-report")
    )


def report_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the exports month by month through the incremental refresh."""
    return weekly.replay_exports(spark, ExportLocations.in_folder(folder))


# --- streams ------------------------------------------------------------------


def cohort_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the cohort exports of ``folder`` into a current cohort table; returns the table."""
    from cohortlens.streaming import ingest

    work = new_work_dir(spark, "cohort-stream")
    ingest.start_cohort_upsert(
        spark, ingest.LandingFiles(folder), f"{work}/table", f"{work}/quarantine", f"{work}/checkpoint"
    ).awaitTermination()
    return weekly.cohort_table(spark, f"{work}/table").read()


def spend_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the spend export of ``folder`` into a current spend table; returns the table."""
    from cohortlens.streaming import ingest

    work = new_work_dir(spark, "spend-stream")
    ingest.start_spend_upsert(
        spark, ingest.LandingFiles(folder), f"{work}/table", f"{work}/quarantine", f"{work}/checkpoint"
    ).awaitTermination()
    return weekly.spend_table(spark, f"{work}/table").read()


def campaign_report_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream cohort and spend exports through the report refresh; returns the report table."""
    from cohortlens.streaming import ingest

    work = new_work_dir(spark, "report-stream")
    countries = pipeline(spark, folder).raw.countries
    ingest.start_report_stream(
        spark, ingest.LandingFiles(folder), countries, f"{work}/state", f"{work}/checkpoint"
    ).awaitTermination()
    return ingest.report_table(spark, f"{work}/state")


def hourly_export_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per export and hour of export time, maintained by a stream over ``folder``."""
    from cohortlens.streaming import ingest

    work = new_work_dir(spark, "export-volume")
    ingest.start_export_volume(
        spark, ingest.LandingFiles(folder), f"{work}/table", f"{work}/checkpoint"
    ).awaitTermination()
    return spark.read.parquet(f"{work}/table")


# --- approximate answers, samples and models ---------------------------------


def approx_distinct_trackers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_trackers(pipeline(spark, folder).cohorts)


def cpi_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.cpi_quantiles(pipeline(spark, folder).spend)


def stratified_cohort_sample(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return approx.stratified_sample(pipeline(spark, folder).cohorts, seed)


def approx_heavy_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_heavy_campaigns(pipeline(spark, folder).cohorts)


def ltv_curve_fit(spark: SparkSession, folder: str) -> DataFrame:
    return models.ltv_curve_fit(analytics.cumulative_arpu_curve(pipeline(spark, folder).cohorts))


def payer_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.payer_propensity(pipeline(spark, folder).cohorts)


def d30_revenue_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.d30_revenue(pipeline(spark, folder).cohorts)


def campaign_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Campaigns grouped by their retention, revenue and cost per install."""
    p = pipeline(spark, folder)
    return models.campaign_clusters(p.cohorts, p.spend)
