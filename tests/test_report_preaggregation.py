"""The reports aggregate each side before matching; check them against the matched rows.

Aggregating the full outer match row by row is the plain statement of the
reports; the pre-aggregated plan must give the same rows, including cells
where one cohort cell meets several spend rows.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import Row

from cohortlens.operators import reports
from cohortlens.operators.measures import add_measures
from cohortlens.plans.pipeline import ReportPipeline
from cohortlens.sources.exports import (
    COHORT_EXPORT_SCHEMA,
    COUNTRY_MAP_SCHEMA,
    SPEND_EXPORT_SCHEMA,
    RawExports,
    union_platforms,
)

from compare import _norm


def _rows(df):
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def _check(pipe: ReportPipeline) -> None:
    measured = pipe.measured
    pairs = [
        (pipe.campaign_report, reports.campaign_report_of_matched(measured)),
        (pipe.publisher_report, reports.publisher_report_of_matched(measured)),
    ]
    for fast, plain in pairs:
        assert fast.columns == plain.columns
        assert _rows(fast) == _rows(plain)
    partial = pipe.publisher_partial()
    campaign, publisher = pipe.reports_from_partial(partial)
    assert _rows(campaign) == _rows(pipe.campaign_report)
    assert _rows(publisher) == _rows(pipe.publisher_report)


@pytest.mark.parametrize("which", ["odd", "small"])
def test_reports_equal_aggregation_of_matched_rows(spark, odd_dir, sf_small, which):
    _check(ReportPipeline.from_folder(spark, odd_dir if which == "odd" else sf_small))


def _cohort(spark, rows, os):
    from pyspark.sql import functions as F

    names = [f.name for f in COHORT_EXPORT_SCHEMA.fields]
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, COHORT_EXPORT_SCHEMA).withColumn("os", F.lit(os))


def test_reports_on_a_hot_cell_meeting_two_spend_rows(spark):
    # Made-up rows: one campaign cell with many cohort rows over two
    # publishers, matched by two spend rows of the same key; a cell without
    # spend; spend with an unknown source (null network); infinite ARPU rows.
    base = dict(date="2018-07-14", tracker="t1", network="Paid:Video:Unity", campaign="C1",
                creative="cr", country="US", exported_at=dt.datetime(2018, 7, 22))
    cohort_rows = []
    for i in range(40):
        cohort_rows.append(dict(base, adgroup=f"pub{i % 2}", days_after_install=i % 9,
                                cohort_size=0 if i % 7 == 0 else 100 + i, revenue=1.5 * i,
                                retained_users=i, paying_user_size=i % 3, revenue_total=2.0 * i,
                                lifetime_value=0.1 * i, paying_users=1, sessions=3, time_spent=10))
    cohort_rows.append(dict(base, campaign="C2", adgroup="pub9", days_after_install=0, cohort_size=5,
                            revenue=2.0, retained_users=5, paying_user_size=1))
    ios = _cohort(spark, cohort_rows, "iOS")
    android = _cohort(spark, [dict(base, adgroup="p", days_after_install=0, cohort_size=3)], "android")
    spend_names = [f.name for f in SPEND_EXPORT_SCHEMA.fields]
    spend_rows = [
        dict(date="2018-07-14", source="Unity Ads", os="iOS", country="United States", campaign="C1",
             cost=100.0, impressions=1000, clicks=50, installs=20, ecpi=5.0, ctr=0.05, cvr=0.4),
        dict(date="2018-07-14", source="Unity Ads", os="iOS", country="United States", campaign="C1",
             cost=80.0, impressions=900, clicks=40, installs=0, ecpi=None, ctr=0.04, cvr=0.3),
        dict(date="2018-07-14", source="Nowhere", os="iOS", country="United States", campaign="C1",
             cost=7.0, installs=1),
        dict(date="2018-07-15", source="Unity Ads", os="iOS", country="United States", campaign="C1",
             cost=9.0, installs=3),
    ]
    spend = spark.createDataFrame([tuple(r.get(n) for n in spend_names) for r in spend_rows], SPEND_EXPORT_SCHEMA)
    countries = spark.createDataFrame([Row(country_name="United States", country_code="US")], COUNTRY_MAP_SCHEMA)
    pipe = ReportPipeline(RawExports(union_platforms(ios, android), spend, countries))
    _check(pipe)
    c1 = [r for r in pipe.campaign_report.collect() if r.campaign_uni == "C1" and r.os == "iOS"]
    assert len(c1) == 1
    cohort_day_0 = sum(r["cohort_size"] for r in cohort_rows[:40] if r["days_after_install"] == 0)
    assert c1[0].cost == 100.0 and c1[0].cohort_day_0 == 2 * cohort_day_0


def test_measured_cohorts_match_measures_of_matched_rows(spark, odd_dir):
    pipe = ReportPipeline.from_folder(spark, odd_dir)
    cols = ["date", "network", "os", "campaign_uni", "country", "adgroup", "cohort_day_0", "d7_arpu"]
    left = add_measures(pipe.cohorts).select(*cols).distinct()
    right = pipe.measured.where("has_cohort").select(*cols).distinct()
    assert _rows(left) == _rows(right)
