"""The weekly report as one lazy plan.

``ReportPipeline`` names each stage of the report (conformed cohorts,
conformed spend, matched rows, measures, decisions, reports) as a lazy
DataFrame, so every query and job picks the stage it needs and Catalyst
prunes the rest. The reports aggregate each side before matching, so they
never build the matched rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cohortlens.config import DEFAULT_CONFIG, ReportConfig
from cohortlens.operators.conform import conform_cohorts, conform_spend, excluded_cohorts
from cohortlens.operators.decisions import decide_cohorts
from cohortlens.operators.joins import match_cohorts_to_spend
from cohortlens.operators.measures import add_decisions, add_measures
from cohortlens.operators.reports import (
    CAMPAIGN_KEYS,
    PUBLISHER_KEYS,
    campaign_report,
    campaign_report_from_partial,
    creative_report,
    date_range,
    matched_partial,
    publisher_report,
    publisher_report_from_partial,
    rollup_partial,
)
from cohortlens.sources.exports import ExportLocations, RawExports, read_exports


@dataclass
class ReportPipeline:
    """Stages of the weekly report over one set of raw exports.

    ``by`` names columns that the cohort and spend rows have in common besides
    the exports' own, such as the run a row was seen by. Rows match and add up
    only within equal values of them, so one plan yields a report for each.
    """

    raw: RawExports
    cfg: ReportConfig = DEFAULT_CONFIG
    by: tuple[str, ...] = ()

    @classmethod
    def from_locations(
        cls, spark: SparkSession, locations: ExportLocations, cfg: ReportConfig = DEFAULT_CONFIG
    ) -> "ReportPipeline":
        return cls(read_exports(spark, locations), cfg)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT_CONFIG
    ) -> "ReportPipeline":
        return cls.from_locations(spark, ExportLocations.in_folder(folder), cfg)

    @cached_property
    def kept_cohorts(self) -> DataFrame:
        """Cohort rows after the network exclusion, before the zero fill."""
        return excluded_cohorts(self.raw.cohorts, self.cfg)

    @cached_property
    def cohorts(self) -> DataFrame:
        return conform_cohorts(self.raw.cohorts, self.cfg, self.by)

    @cached_property
    def spend(self) -> DataFrame:
        return conform_spend(self.raw.spend, self.raw.countries, self.cfg, self.by)

    @cached_property
    def matched(self) -> DataFrame:
        """Full outer match of cohorts and spend, with has_cohort / has_spend flags."""
        return match_cohorts_to_spend(self.cohorts, self.spend)

    @cached_property
    def measured(self) -> DataFrame:
        return add_measures(self.matched, self.cfg)

    @cached_property
    def decided(self) -> DataFrame:
        return add_decisions(self.measured, self.cfg)

    @cached_property
    def measured_cohorts(self) -> DataFrame:
        """Conformed cohort rows with their milestone measures, before matching."""
        return add_measures(self.cohorts, self.cfg)

    @cached_property
    def decided_cohorts(self) -> DataFrame:
        """Every conformed cohort row once, with its decisions against all spend it matches."""
        return decide_cohorts(self.cohorts, self.spend, self.cfg, self.by)

    @cached_property
    def campaign_report(self) -> DataFrame:
        return campaign_report(self.measured_cohorts, self.spend, self.by)

    @cached_property
    def publisher_report(self) -> DataFrame:
        return publisher_report(self.measured_cohorts, self.spend)

    @cached_property
    def creative_report(self) -> DataFrame:
        return creative_report(self.measured_cohorts, self.spend)

    @cached_property
    def date_range(self) -> DataFrame:
        return date_range(self.kept_cohorts)

    def publisher_partial(self) -> DataFrame:
        """Partial aggregates at publisher grain; both reports finish from them."""
        return matched_partial(self.measured_cohorts, self.spend, PUBLISHER_KEYS)

    def reports_from_partial(self, partial: DataFrame) -> tuple[DataFrame, DataFrame]:
        """(campaign report, publisher report) from one publisher-grain partial.

        Every report row has a non-null adgroup (the cohort side is zero
        filled), so rolling the publisher partial up gives the campaign
        report exactly.
        """
        campaign = campaign_report_from_partial(rollup_partial(partial, CAMPAIGN_KEYS))
        publisher = publisher_report_from_partial(partial)
        return campaign, publisher
