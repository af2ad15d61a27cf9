"""Jobs and streams reach the same tables as the batch queries, and survive reruns."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from cohortlens.plans import queries as q
from cohortlens.plans import weekly
from cohortlens.sources.exports import ExportLocations
from cohortlens.streaming import ingest


def _bag(df, ndigits=6):
    return Counter(tuple(round(v, ndigits) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_weekly_job_rerun_replaces_outputs(spark, sf_small, scratch):
    loc = ExportLocations.in_folder(sf_small)
    out = os.path.join(scratch, "out")
    first = _bag(weekly.weekly_video_report(spark, loc, out))
    second = _bag(weekly.weekly_video_report(spark, loc, out))
    assert first == second == _bag(q.campaign_report(spark, sf_small))
    assert sorted(os.listdir(out)) == sorted([weekly.CAMPAIGN_OUTPUT, weekly.PUBLISHER_OUTPUT, weekly.DATES_OUTPUT])


def test_report_publish_counts_match_queries(spark, sf_small, scratch):
    counts = {r.output: r.rows for r in weekly.report_publish(spark, ExportLocations.in_folder(sf_small), scratch).collect()}
    assert counts == {
        "sort by date": q.campaign_report(spark, sf_small).count(),
        "sorted with pubs": q.publisher_report(spark, sf_small).count(),
        "dates": 1,
    }


def test_published_text_keeps_spaces(spark, odd_dir, scratch):
    paths = weekly.publish_weekly_report(spark, ExportLocations.in_folder(odd_dir), scratch, format="csv")
    written = spark.read.options(**weekly.CSV_TEXT_OPTIONS).csv(paths[weekly.PUBLISHER_OUTPUT])
    expected = q.publisher_report(spark, odd_dir).select("campaign_uni").distinct()
    assert set(r[0] for r in written.select("campaign_uni").distinct().collect()) == set(
        r[0] for r in expected.collect()
    )


def test_cohort_stream_equals_batch_upsert(spark, sf_small, scratch):
    landing = ingest.LandingFiles(sf_small)
    ingest.start_cohort_upsert(spark, landing, f"{scratch}/t", f"{scratch}/q", f"{scratch}/c").awaitTermination()
    # A restart with the same checkpoint finds nothing new and changes nothing.
    ingest.start_cohort_upsert(spark, landing, f"{scratch}/t", f"{scratch}/q", f"{scratch}/c").awaitTermination()
    streamed = weekly.cohort_table(spark, f"{scratch}/t").read()
    assert _bag(streamed) == _bag(q.cohort_latest_upsert(spark, sf_small))
    keys = ["os", "tracker", "date", "country", "days_after_install"]
    assert streamed.groupBy(*keys).count().where(F.col("count") > 1).count() == 0


def test_merging_a_batch_twice_changes_nothing(spark, sf_small, scratch):
    loc = ExportLocations.in_folder(sf_small)
    once = _bag(weekly.upsert_spend_export(spark, loc, f"{scratch}/s"))
    twice = _bag(weekly.upsert_spend_export(spark, loc, f"{scratch}/s"))
    assert once == twice == _bag(q.spend_latest_upsert(spark, sf_small))


def test_refresh_and_report_stream_equal_latest_report(spark, sf_small, scratch):
    expected = _bag(q.campaign_report_latest(spark, sf_small))
    refreshed = weekly.replay_exports(spark, ExportLocations.in_folder(sf_small), f"{scratch}/r")
    assert _bag(refreshed) == expected
    countries = q.pipeline(spark, sf_small).raw.countries
    ingest.start_report_stream(
        spark, ingest.LandingFiles(sf_small), countries, f"{scratch}/s", f"{scratch}/c"
    ).awaitTermination()
    assert _bag(ingest.report_table(spark, f"{scratch}/s")) == expected


def test_hourly_export_volume_matches_brute_force(spark, odd_dir):
    got = {(r.export, r.window_start): (r.rows, r.late_rows) for r in q.hourly_export_volume(spark, odd_dir).collect()}
    p = q.pipeline(spark, odd_dir).raw
    rows = []
    for r in p.cohorts.select("os", "date", "days_after_install", "exported_at").collect():
        rows.append(("cohort_ios" if r.os == "iOS" else "cohort_android", r.date, r.days_after_install, r.exported_at))
    for r in p.spend.select("date", "exported_at").collect():
        rows.append(("ad_spend", r.date, 0, r.exported_at))
    import datetime as dt

    want = Counter()
    late = Counter()
    for export, text, age, ts in rows:
        hour = ts.replace(minute=0, second=0, microsecond=0)
        want[(export, hour)] += 1
        try:
            day = dt.datetime.strptime(text, "%Y-%m-%d") if text and len(text) == 10 else None
        except ValueError:
            day = None
        if day is not None and age is not None and ts - (day + dt.timedelta(days=age)) > dt.timedelta(hours=48):
            late[(export, hour)] += 1
    assert {k: (v, late[k]) for k, v in want.items()} == got


def test_replay_on_odd_tables_equals_latest_report(spark, odd_dir, scratch):
    expected = _bag(q.campaign_report_latest(spark, odd_dir))
    refreshed = weekly.replay_exports(spark, ExportLocations.in_folder(odd_dir), f"{scratch}/odd-replay")
    assert _bag(refreshed) == expected
