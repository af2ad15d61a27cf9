"""Past weekly reports as their readers saw them, and the state the exports were in at other times."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from cohortlens.config import DEFAULT_CONFIG, ReportConfig
from cohortlens.operators import as_of
from cohortlens.operators.current import COHORT_CELL_KEY, COHORT_CURRENT_COLUMNS, SPEND_CURRENT_COLUMNS, SPEND_KEY
from cohortlens.plans.pipeline import ReportPipeline
from cohortlens.plans.weekly import REFRESH_COLUMNS, date_text_in
from cohortlens.sources import validate
from cohortlens.sources.exports import RawExports
from cohortlens.sources.tables import CurrentTable

WEEKLY_REPORT_COLUMNS: tuple[str, ...] = (as_of.RUN_END, *REFRESH_COLUMNS)


def weekly_reports_as_seen(
    raw: RawExports, runs: Collection[dt.date] | None = None, cfg: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The campaign report of every weekly run, or of some, from what each could see at its time.

    One plan serves all runs: rows carry the run they were seen by through
    the whole report. For chosen runs only their install dates are read.
    """
    if runs is not None and not runs:
        raise ValueError("name at least one run, or None for all")
    if runs is not None:
        wanted = date_text_in(str(min(runs) - dt.timedelta(days=7)), str(max(runs)))
        raw = RawExports(raw.cohorts.where(wanted), raw.spend.where(wanted), raw.countries)
    cohorts = validate.valid_cohort_rows(raw.cohorts).select(*COHORT_CURRENT_COLUMNS)
    spend = validate.valid_spend_rows(raw.spend).select(*SPEND_CURRENT_COLUMNS)
    seen = RawExports(
        as_of.rows_seen_by_runs(cohorts, COHORT_CELL_KEY, runs),
        as_of.rows_seen_by_runs(spend, SPEND_KEY, runs),
        raw.countries,
    )
    return ReportPipeline(seen, cfg, by=(as_of.RUN_END,)).campaign_report.select(*WEEKLY_REPORT_COLUMNS)


def weekly_reports_table(spark: SparkSession, root: str) -> CurrentTable:
    """The published weekly reports at ``root``, kept by the end of their run."""
    return CurrentTable(spark, root, WEEKLY_REPORT_COLUMNS[:6], WEEKLY_REPORT_COLUMNS, by=as_of.RUN_END)


def backfill_weekly_reports(
    spark: SparkSession,
    raw: RawExports,
    root: str,
    runs: Collection[dt.date] | None = None,
    cfg: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Publish the weekly reports under ``root``, all of them or only some runs.

    Rebuilding some runs replaces their reports and leaves all others as they
    are. Returns every published report.
    """
    table = weekly_reports_table(spark, root)
    table.replace(weekly_reports_as_seen(raw, runs, cfg), runs)
    return table.read()


def weekly_decision_changes(
    raw: RawExports,
    earlier_run: dt.datetime | str,
    later_run: dt.datetime | str,
    cfg: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Cohorts whose bucket changed between two runs, each over what had been exported before it."""
    runs = {"earlier": earlier_run, "later": later_run}
    seen = RawExports(
        as_of.rows_by_run(validate.valid_cohort_rows(raw.cohorts).select(*COHORT_CURRENT_COLUMNS), COHORT_CELL_KEY, runs),
        as_of.rows_by_run(validate.valid_spend_rows(raw.spend).select(*SPEND_CURRENT_COLUMNS), SPEND_KEY, runs),
        raw.countries,
    )
    return as_of.bucket_changes(ReportPipeline(seen, cfg, by=("run",)).decided_cohorts)
