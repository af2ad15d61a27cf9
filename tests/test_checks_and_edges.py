"""Audits against brute force, and column rules on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.columns import normalize_os, ratio, unify_campaign, weeks_after_install
from cohortlens.operators.audit import campaign_name_near_matches
from cohortlens.operators.conform import conform_spend, exclude_networks
from cohortlens.operators.current import tracker_dimension_history
from cohortlens.operators.joins import match_cohorts_to_spend
from cohortlens.plans import queries as q


def test_column_profile_matches_brute_force(spark, odd_dir):
    got = {(r.source, r.column): r for r in q.column_profile(spark, odd_dir).collect()}
    types = {"VARCHAR": "string", "BIGINT": "bigint", "DOUBLE": "double", "TIMESTAMP WITH TIME ZONE": "timestamp"}
    for table in ("cohort_ios", "cohort_android", "ad_spend", "country_map"):
        path = f"{odd_dir}/{table}.parquet"
        desc = duckdb.sql(f"DESCRIBE SELECT * FROM '{path}'").fetchall()
        rows = duckdb.sql(f"SELECT count(*) FROM '{path}'").fetchall()[0][0]
        for pos, (name, dtype, *_) in enumerate(desc, start=1):
            non_null = duckdb.sql(f'SELECT count("{name}") FROM \'{path}\'').fetchall()[0][0]
            r = got.pop((table, name))
            assert (r.position, r.data_type, r.non_null, r.rows) == (pos, types[dtype], non_null, rows)
    assert not got


def _history_brute_force(rows):
    by_tracker = {}
    for r in rows:
        by_tracker.setdefault((r.os, r.tracker), []).append(r)
    out = []

    def key(r):
        attrs = tuple((v is not None, v or "") for v in (r.network, r.campaign, r.adgroup, r.creative))
        return (r.exported_at, attrs)

    for (os_, tracker), rs in by_tracker.items():
        rs.sort(key=key)
        versions = []
        prev = None
        for r in rs:
            attrs = (r.network, r.campaign, r.adgroup, r.creative)
            if prev is None or attrs != prev:
                versions.append((attrs, r.exported_at))
            prev = attrs
        for i, (attrs, start) in enumerate(versions):
            end = versions[i + 1][1] if i + 1 < len(versions) else None
            out.append((os_, tracker, *attrs, start, end, end is None))
    return Counter(out)


def test_tracker_history_matches_brute_force(spark, odd_dir):
    raw = q.pipeline(spark, odd_dir).raw.cohorts
    got = Counter(tuple(r) for r in q.tracker_dimension_history(spark, odd_dir).collect())
    want = _history_brute_force(raw.select("os", "tracker", "network", "campaign", "adgroup", "creative", "exported_at").collect())
    assert got == want


def test_tracker_history_across_days(spark):
    # Made-up exports of one tracker: a change inside a day, a change back on the next day,
    # and two days with the same attributes (no new version).
    base = dt.datetime(2018, 7, 1, 10)
    rows = [
        ("iOS", "t1", "Paid:Video:Vungle", "a", "p", "c", base),
        ("iOS", "t1", "Paid:Video:Vungle", "b", "p", "c", base + dt.timedelta(hours=1)),
        ("iOS", "t1", "Paid:Video:Vungle", "b", "p", "c", base + dt.timedelta(days=1)),
        ("iOS", "t1", "Paid:Video:Vungle", "a", "p", "c", base + dt.timedelta(days=2)),
        ("iOS", "t1", "Paid:Video:Vungle", "a", "p", None, base + dt.timedelta(days=2)),
    ]
    schema = "os string, tracker string, network string, campaign string, adgroup string, creative string, exported_at timestamp"
    df = spark.createDataFrame(rows, schema)
    got = Counter(tuple(r) for r in tracker_dimension_history(df).collect())
    assert got == _history_brute_force(df.collect()) and sum(got.values()) == 4


def test_near_matches_find_case_and_space_differences(spark):
    # Made-up campaign names that differ only in case or surrounding white space.
    cohorts = spark.createDataFrame(
        [("Paid:Video:Unity", "Summer Push "), ("Paid:Video:Unity", "summer push"), ("Paid:Video:Unity", "other"),
         ("Paid:Video:Unity", None), ("Paid:Video:Vungle", "Summer Push")],
        "network string, campaign_uni string",
    )
    spend = spark.createDataFrame(
        [("Paid:Video:Unity", "Summer Push"), ("Paid:Video:Unity", "Summer Push"), ("Paid:Video:Unity", "\tOTHER")],
        "network string, campaign_uni string",
    )
    got = sorted(tuple(r) for r in campaign_name_near_matches(cohorts, spend).collect())
    assert got == [
        ("Paid:Video:Unity", "Summer Push ", "Summer Push", 1, 2),
        ("Paid:Video:Unity", "other", "\tOTHER", 1, 1),
        ("Paid:Video:Unity", "summer push", "Summer Push", 1, 2),
    ]


def test_column_rules(spark):
    df = spark.createDataFrame(
        [
            ("Paid:Video:Vungle", "iOS", "alpha_12_34", "Android", 5.0, 0),
            ("Paid:Video:Vungle", "iOS", "Forge of Empires_x_77", "ANDROID", -5.0, 0),
            ("Paid:Video:Vungle", "iOS", "Forge of Empires", "iOS", 0.0, 0),
            ("Paid:Video:Vungle", "iOS", "_x", None, None, 3),
            ("Paid:Video:AdColony", "iOS", "beta", None, 6.0, 3),
            ("Paid:Video:AdColony", "android", "beta", None, None, None),
            ("Paid:Video:Unity", "android", "gamma_1", None, 1.0, 10),
        ],
        "network string, os string, campaign string, spend_os string, n double, d long",
    )
    out = df.select(
        unify_campaign("network", "os", "campaign").alias("uni"),
        normalize_os("spend_os").alias("os2"),
        ratio("n", "d").alias("r"),
    ).collect()
    assert [r.uni for r in out] == [
        "alpha",
        "Forge of Empires_x",
        "Forge of Empires",
        "",
        "Game of Thrones: Conquest iOS  beta",
        "Game of Thrones: Conquest Android beta",
        "gamma_1",
    ]
    assert [r.os2 for r in out][:3] == ["android", "aNDROID", "iOS"]
    assert out[0].r == math.inf and out[1].r == -math.inf and out[2].r is None
    assert out[3].r is None and out[4].r == 2.0 and out[5].r is None
    weeks = spark.range(0, 11).select(weeks_after_install(F.col("id")).alias("w")).collect()
    assert [r.w for r in weeks] == [0, 0, 0, 0, 1, 1, 1, 1, 1, 1, 1]


def test_exclusion_keeps_null_networks(spark):
    df = spark.createDataFrame([("Organic",), (None,), ("Paid:Video:Vungle",), ("organic",)], "network string")
    assert sorted((r.network or "") for r in exclude_networks(df, ["Organic"]).collect()) == ["", "Paid:Video:Vungle", "organic"]


def test_null_country_names_match_and_double_names_double(spark):
    spend = spark.createDataFrame(
        [("2018-07-14", "Vungle", "iOS", None, "x", 1.0, 1, 1, 1, 1.0, 1.0, 1.0),
         ("2018-07-14", "Vungle", "iOS", "Congo", "x", 1.0, 1, 1, 1, 1.0, 1.0, 1.0)],
        "date string, source string, os string, country string, campaign string, cost double, "
        "impressions long, clicks long, installs long, ecpi double, ctr double, cvr double",
    )
    countries = spark.createDataFrame([(None, None), ("Congo", "cg"), ("Congo", "cd")], "country_name string, country_code string")
    rows = conform_spend(spend, countries).collect()
    assert sorted((r.country_full or "", r.country_code or "") for r in rows) == [("", ""), ("Congo", "cd"), ("Congo", "cg")]


def test_repeated_spend_multiplies_cohort_rows(spark):
    cohort_schema = T.StructType(
        [T.StructField(n, t) for n, t in [
            ("date", T.DateType()), ("os", T.StringType()), ("tracker", T.StringType()), ("network", T.StringType()),
            ("campaign", T.StringType()), ("campaign_uni", T.StringType()), ("adgroup", T.StringType()),
            ("creative", T.StringType()), ("country", T.StringType()), ("days_after_install", T.LongType()),
            ("weeks_after_install", T.LongType()), ("cohort_size", T.LongType()), ("paying_users", T.LongType()),
            ("sessions", T.LongType()), ("revenue", T.DoubleType()), ("revenue_total", T.DoubleType()),
            ("time_spent", T.LongType()), ("lifetime_value", T.DoubleType()), ("retained_users", T.LongType()),
            ("paying_user_size", T.LongType())]]
    )
    day = dt.date(2018, 7, 14)
    cohorts = spark.createDataFrame(
        [Row(day, "iOS", "t", "n", "c", "c", "a", "cr", "us", 0, 0, 10, 0, 0, 1.0, 1.0, 0, 0.0, 1, 0)], cohort_schema
    )
    spend_schema = "date date, source string, network string, os string, country_full string, country_code string, campaign string, campaign_uni string, cost double, impressions long, clicks long, installs long, ecpi double, ctr double, cvr double, spend_cpi double"
    spend = spark.createDataFrame(
        [(day, "s", "n", "iOS", "US", "us", "c", "c", 5.0, 1, 1, 1, 1.0, 1.0, 1.0, 5.0),
         (day, "s", "n", "iOS", "US", "us", "c", "c", 7.0, 1, 1, 1, 1.0, 1.0, 1.0, 7.0),
         (day, "s", "n", "iOS", "US", None, "c", "c", 9.0, 1, 1, 1, 1.0, 1.0, 1.0, 9.0)],
        spend_schema,
    )
    rows = match_cohorts_to_spend(cohorts, spend).collect()
    assert sorted((r.has_cohort, r.cost) for r in rows) == [(False, 9.0), (True, 5.0), (True, 7.0)]


def test_spend_without_installs_counts_costly_rows_with_no_installs(spark):
    from cohortlens.operators.analytics import spend_without_installs

    schema = "network string, os string, cost double, installs long"
    # Made-up spend rows: zero and missing installs, a free row, a refund and a missing cost.
    rows = [
        ("Paid:Video:Vungle", "iOS", 10.0, 0),
        ("Paid:Video:Vungle", "iOS", 5.0, None),
        ("Paid:Video:Vungle", "iOS", 0.0, 0),
        ("Paid:Video:Vungle", "iOS", 25.0, 4),
        ("Paid:Video:Vungle", "iOS", -3.0, 0),
        ("Paid:Video:Vungle", "iOS", None, 0),
        (None, "android", 0.0, 0),
    ]
    got = {(r.network, r.os): r for r in spend_without_installs(spark.createDataFrame(rows, schema)).collect()}
    vungle = got[("Paid:Video:Vungle", "iOS")]
    assert vungle.spend_rows == 6
    assert vungle.rows_without_installs == 2
    assert vungle.cost_without_installs == 15.0
    assert vungle.cost == 37.0
    assert math.isclose(vungle.share_of_cost, 15.0 / 37.0)
    unknown = got[(None, "android")]
    assert unknown.rows_without_installs == 0 and unknown.cost_without_installs == 0.0
    assert unknown.share_of_cost is None
