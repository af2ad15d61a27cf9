"""Earlier states of the reports: weekly runs, decision changes, revisions, gaps and splits.

Statements over whole tables are compared in test_reference_sql; the small rows
here are made up for the tests, each worked out by hand.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import as_of, completeness, decisions, reports
from cohortlens.operators.current import COHORT_CURRENT_COLUMNS, SPEND_CURRENT_COLUMNS
from cohortlens.plans import backfill
from cohortlens.plans import queries as q
from cohortlens.plans import reference_sql as ref
from cohortlens.sources.exports import COHORT_EXPORT_SCHEMA, SPEND_EXPORT_SCHEMA, RawExports, bind_by_name

from compare import _norm, duck_rows

RUN = dt.date(2018, 7, 21)
VUNGLE = "Paid:Video:Vungle"


def bag(df):
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def cohort_rows(spark, rows, **defaults):
    """Raw iOS cohort rows from dicts; what they leave out is as in `defaults` or here."""
    base = {"date": "2018-07-18", "tracker": "aaaaaaa", "network": VUNGLE, "campaign": "c", "adgroup": "p",
            "country": "us", "days_after_install": 0, "cohort_size": 10, "revenue": 0.0, "revenue_total": 0.0,
            "retained_users": 0, "paying_user_size": 0, "exported_at": dt.datetime(2018, 7, 19)}
    names = [f.name for f in COHORT_EXPORT_SCHEMA.fields]
    tuples = [tuple({**base, **defaults, **r}.get(n) for n in names) for r in rows]
    return spark.createDataFrame(tuples, COHORT_EXPORT_SCHEMA).withColumn("os", F.lit("iOS"))


def spend_rows(spark, rows, **defaults):
    base = {"date": "2018-07-18", "source": "Vungle", "os": "iOS", "country": "United States", "campaign": "c",
            "cost": 20.0, "installs": 10, "exported_at": dt.datetime(2018, 7, 19)}
    names = [f.name for f in SPEND_EXPORT_SCHEMA.fields]
    return spark.createDataFrame([tuple({**base, **defaults, **r}.get(n) for n in names) for r in rows], SPEND_EXPORT_SCHEMA)


@pytest.fixture(scope="module")
def countries(spark):
    return spark.createDataFrame([("United States", "us")], "country_name string, country_code string")


@pytest.mark.parametrize("tables", ["odd_dir", "sf_small"])
def test_each_weekly_report_is_the_latest_report_of_its_time(spark, request, scratch, tables):
    folder = request.getfixturevalue(tables)
    published = backfill.backfill_weekly_reports(spark, q.pipeline(spark, folder).raw, scratch)
    ends = sorted(r[0] for r in published.select("run_end").distinct().collect())
    assert len(ends) > 8 and all((end - RUN).days % 7 == 0 for end in ends)
    for end in (ends[0], RUN, ends[-1]):
        sql = ref.as_of(ref.CAMPAIGN_REPORT_LATEST_SQL, f"{end + dt.timedelta(days=1)} 00:00")
        _, rows = duck_rows(folder, sql)
        expected = [r for r in rows if end - dt.timedelta(days=7) <= r[0] <= end]
        got = published.where(F.col("run_end") == F.lit(end)).drop("run_end")
        assert bag(got) == Counter(tuple(_norm(v) for v in r) for r in expected)


def test_rebuilding_a_run_leaves_the_others_and_ignores_later_exports(spark, scratch, countries):
    cohorts = cohort_rows(spark, [{"date": f"2018-07-{d}", "exported_at": dt.datetime(2018, 7, d)} for d in (13, 14, 18, 21, 25)])
    raw = RawExports(cohorts, spend_rows(spark, [{}]), countries)
    before = backfill.backfill_weekly_reports(spark, raw, scratch)
    per_run = before.groupBy("run_end").agg(F.collect_set(F.dayofmonth("date")).alias("days")).collect()
    assert {r.run_end.isoformat(): sorted(r.days) for r in per_run} == {
        "2018-07-14": [13, 14], "2018-07-21": [14, 18, 21], "2018-07-28": [21, 25]}
    rows_before = bag(before)
    restated = cohort_rows(spark, [{"cohort_size": 99, "exported_at": dt.datetime(2018, 7, 22)}, {"cohort_size": 55, "exported_at": dt.datetime(2018, 7, 21, 23)}])
    more = RawExports(cohorts.unionByName(restated), raw.spend, countries)
    after = backfill.backfill_weekly_reports(spark, more, scratch, [RUN])
    changed = after.where("run_end = '2018-07-21' and date = '2018-07-18'").first()
    assert changed.cohort_day_0 == 55  # exported on the last evening before the run; the 99 came too late
    assert bag(after.where("date <> '2018-07-18'")) == Counter({r: n for r, n in rows_before.items() if r[1] != dt.date(2018, 7, 18)})
    with pytest.raises(ValueError):
        backfill.weekly_reports_as_seen(raw, [])


def test_equal_runs_change_nothing_and_swapped_runs_swap_buckets(spark, odd_dir):
    first, second = "2018-07-22 00:00", "2018-08-19 00:00"
    there = q.weekly_decision_changes(spark, odd_dir, first, second)
    back = q.weekly_decision_changes(spark, odd_dir, second, first)
    columns = ["os", "tracker", "date", "country", "old_bucket", "new_bucket", "cohort_size"]
    assert there.columns == columns
    swapped = back.select("os", "tracker", "date", "country", F.col("new_bucket"), F.col("old_bucket"), "cohort_size")
    assert bag(there) == bag(swapped) and there.count() > 0
    assert q.weekly_decision_changes(spark, odd_dir, first, first).count() == 0


def test_revisions_add_up(spark):
    later = dt.datetime(2018, 7, 23)
    cohorts = cohort_rows(spark, [
        {"revenue": 10.0}, {"revenue": 20.0, "exported_at": later},  # restated
        {"country": "de", "cohort_size": 3, "exported_at": later},  # new
        {"country": "fr", "cohort_size": 4}, {"country": "fr", "network": "Organic", "exported_at": later},  # excluded later
        {"days_after_install": 8, "revenue": 100.0},  # too old to count
    ])
    spend = spend_rows(spark, [{}, {"cost": 25.0, "exported_at": later}, {"source": "Liftoff"}])
    from cohortlens.sources.validate import valid_cohort_rows, valid_spend_rows
    rows = lambda at: {r.measure: tuple(r)[3:] for r in as_of.report_revision_bridge(valid_cohort_rows(cohorts), valid_spend_rows(spend), at).collect()}
    assert rows("2018-07-22 00:00") == {
        "installs": (14.0, 3.0, -4.0, 13.0), "d7_net_revenue": (7.0, 0.0, 7.0, 14.0), "cost": (20.0, 0.0, 5.0, 25.0)}
    for published, added, restated, current in rows("2018-12-01 00:00").values():
        assert added == restated == 0 and published == current
    for published, added, restated, current in rows("2018-01-01 00:00").values():
        assert published == restated == 0 and added == current


def test_missing_ages_and_the_revenue_they_hide(spark):
    from cohortlens.sources.validate import valid_cohort_rows
    ages = lambda tracker, days, **more: [{"tracker": tracker, "days_after_install": d, "revenue": 1.0, "revenue_total": d + 1.0, **more} for d in days]
    rows = cohort_rows(spark, [
        *ages("whole", range(8)), *ages("young", range(3)), *ages("gap", [0, 1, 3, 6, 7, 30]), *ages("late", [14]),
        *ages("unknown", [5], country=None), *ages("zz", [5], country="zz"),
        {"tracker": "refund", "days_after_install": 1, "revenue": 5.0, "revenue_total": 2.0},
    ])
    found = completeness.incomplete_cohorts(valid_cohort_rows(rows).select(*COHORT_CURRENT_COLUMNS))
    assert {r.tracker: tuple(r)[4:] for r in found.collect()} == {
        "gap": (30, 3, 2, 3.0), "late": (14, 8, 0, None), "refund": (1, 1, 0, -3.0)}


def test_installs_split_at_the_pause_with_doubled_spend(spark, countries):
    day = lambda d, **more: {"date": f"2018-07-{d}", "cohort_size": 60, "revenue": 10.0, **more}
    cohorts = cohort_rows(spark, [
        day(10), day(10, days_after_install=7, revenue=0.0),  # no revenue on day 7 of 60 users: pause on the 17th
        day(17), day(18), day(19, cohort_size=0), day(18, days_after_install=8, revenue=500.0),
        day(10, adgroup="kept"),
    ])
    spend = spend_rows(spark, [{"date": f"2018-07-{d}", "cost": c} for d in (10, 17, 18) for c in (1.0, 2.0)])
    from cohortlens.operators.conform import conform_cohorts, conform_spend
    decided = decisions.decide_cohorts(conform_cohorts(cohorts), conform_spend(spend, countries))
    (row,) = decisions.installs_after_pause(decided).collect()
    assert (row.adgroup, row.paused_on.day, row.installs_before, row.installs_after, row.last_install_date.day) == ("p", 17, 120, 60, 18)
    assert row.d7_net_revenue_after == pytest.approx(0.7 * 20)


def test_split_cost_loses_nothing(spark, odd_dir):
    total = lambda df: df.agg(F.sum("cost")).first()[0]
    assert total(q.publisher_return(spark, odd_dir)) == pytest.approx(total(q.campaign_report_latest(spark, odd_dir)))
    cell = [dt.date(2018, 7, 1), VUNGLE, "iOS", "us"]
    rows = [(*cell, "c", "a", 9.0, 2, 1.0), (*cell, "c", "b", 9.0, 1, 0.0), (*cell, "d", "a", 8.0, 0, 0.0), (*cell, "d", "b", 8.0, 0, 0.0), (*cell, "e", "a", None, 5, 2.0)]
    report = spark.createDataFrame(rows, "date date, network string, os string, country string, campaign_uni string, adgroup string, cost double, cohort_day_0 long, d7_net_revenue double")
    got = {r.adgroup: r for r in reports.publisher_return(report).collect()}
    assert (got["a"].cost, got["a"].installs, got["a"].costed_installs, got["a"].cpi) == (10.0, 7, 2, 5.0)
    assert (got["b"].cost, got["b"].cpi, got["b"].d7_roas) == (7.0, 7.0, 0.0)
