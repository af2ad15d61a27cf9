"""Each query against its DuckDB reference statement, on clean and odd tables.

The odd tables hold nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from cohortlens.plans import queries as q
from cohortlens.plans import reference_sql as ref

from compare import assert_same_rows

CASES = {
    "cohort_conform": ref.COHORT_CONFORM_SQL,
    "spend_conform": ref.SPEND_CONFORM_SQL,
    "cohort_spend_join": ref.COHORT_SPEND_JOIN_SQL,
    "cohort_measures": ref.COHORT_MEASURES_SQL,
    "cohort_decisions": ref.COHORT_DECISIONS_SQL,
    "campaign_report": ref.CAMPAIGN_REPORT_SQL,
    "publisher_report": ref.PUBLISHER_REPORT_SQL,
    "install_date_range": ref.INSTALL_DATE_RANGE_SQL,
    "all_video_channels_report": ref.ALL_VIDEO_CHANNELS_REPORT_SQL,
    "network_slice_report": ref.NETWORK_SLICE_REPORT_SQL,
    "campaign_summary": ref.CAMPAIGN_SUMMARY_SQL,
    "campaign_report_for_period": ref.CAMPAIGN_REPORT_FOR_PERIOD_SQL,
    "campaign_report_ordered": ref.CAMPAIGN_REPORT_ORDERED_SQL,
    "install_count_reconciliation": ref.INSTALL_COUNT_RECONCILIATION_SQL,
    "roas_by_campaign": ref.ROAS_BY_CAMPAIGN_SQL,
    "country_performance": ref.COUNTRY_PERFORMANCE_SQL,
    "network_daily_summary": ref.NETWORK_DAILY_SUMMARY_SQL,
    "rolling_7day_cpi": ref.ROLLING_7DAY_CPI_SQL,
    "projected_ltv_by_campaign": ref.PROJECTED_LTV_BY_CAMPAIGN_SQL,
    "network_week_over_week": ref.NETWORK_WEEK_OVER_WEEK_SQL,
    "platform_comparison": ref.PLATFORM_COMPARISON_SQL,
    "top_publishers_by_revenue": ref.TOP_PUBLISHERS_BY_REVENUE_SQL,
    "creative_report": ref.CREATIVE_REPORT_SQL,
    "infinite_arpu_rows": ref.INFINITE_ARPU_ROWS_SQL,
    "unmatched_cohort_cells": ref.UNMATCHED_COHORT_CELLS_SQL,
    "unmatched_spend": ref.UNMATCHED_SPEND_SQL,
    "spend_without_installs": ref.SPEND_WITHOUT_INSTALLS_SQL,
    "bucket_summary": ref.BUCKET_SUMMARY_SQL,
    "publisher_pause_list": ref.PUBLISHER_PAUSE_LIST_SQL,
    "bid_headroom_list": ref.BID_HEADROOM_LIST_SQL,
    "pause_changes_by_week": ref.PAUSE_CHANGES_BY_WEEK_SQL,
    "payback_day": ref.PAYBACK_DAY_SQL,
    "weekly_age_curve": ref.WEEKLY_AGE_CURVE_SQL,
    "retention_curve": ref.RETENTION_CURVE_SQL,
    "cumulative_arpu_curve": ref.CUMULATIVE_ARPU_CURVE_SQL,
    "payer_conversion_d7": ref.PAYER_CONVERSION_D7_SQL,
    "engagement_by_age": ref.ENGAGEMENT_BY_AGE_SQL,
    "tracker_report": ref.TRACKER_REPORT_SQL,
    "cohort_size_histogram": ref.COHORT_SIZE_HISTOGRAM_SQL,
    "retention_matrix": ref.RETENTION_MATRIX_SQL,
    "network_check": ref.NETWORK_CHECK_SQL,
    "distinct_key_counts": ref.DISTINCT_KEY_COUNTS_SQL,
    "campaign_key_lists": ref.CAMPAIGN_KEY_LISTS_SQL,
    "campaign_match_check": ref.CAMPAIGN_MATCH_CHECK_SQL,
    "distinct_key_values": ref.DISTINCT_KEY_VALUES_SQL,
    "cohort_export_load": ref.COHORT_EXPORT_LOAD_SQL,
    "cohort_export_quarantine": ref.COHORT_EXPORT_QUARANTINE_SQL,
    "spend_export_load": ref.SPEND_EXPORT_LOAD_SQL,
    "spend_export_quarantine": ref.SPEND_EXPORT_QUARANTINE_SQL,
    "cohort_latest_upsert": ref.COHORT_LATEST_UPSERT_SQL,
    "spend_latest_upsert": ref.SPEND_LATEST_UPSERT_SQL,
    "late_cohort_rows": ref.LATE_COHORT_ROWS_SQL,
    "restated_cohort_rows": ref.RESTATED_COHORT_ROWS_SQL,
    "refund_audit": ref.REFUND_AUDIT_SQL,
    "duplicate_spend_keys": ref.DUPLICATE_SPEND_KEYS_SQL,
    "export_freshness": ref.EXPORT_FRESHNESS_SQL,
    "spend_share_by_week": ref.SPEND_SHARE_BY_WEEK_SQL,
    "spend_anomalies": ref.SPEND_ANOMALIES_SQL,
    "cohort_consistency_violations": ref.COHORT_CONSISTENCY_VIOLATIONS_SQL,
    "country_map_check": ref.COUNTRY_MAP_CHECK_SQL,
    "campaign_report_latest": ref.CAMPAIGN_REPORT_LATEST_SQL,
    "weekly_video_report": ref.WEEKLY_VIDEO_REPORT_SQL,
    "weekly_decision_changes": ref.WEEKLY_DECISION_CHANGES_SQL,
    "report_revision_bridge": ref.REPORT_REVISION_BRIDGE_SQL,
    "incomplete_cohorts": ref.INCOMPLETE_COHORTS_SQL,
    "publisher_return": ref.PUBLISHER_RETURN_SQL,
    "installs_after_pause": ref.INSTALLS_AFTER_PAUSE_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_on_odd_tables(spark, odd_dir, name):
    assert_same_rows(getattr(q, name)(spark, odd_dir), odd_dir, CASES[name])


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_on_small_tables(spark, sf_small, name):
    assert_same_rows(getattr(q, name)(spark, sf_small), sf_small, CASES[name])
