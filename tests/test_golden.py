"""The hand-worked weekly case, from CSV exports with spreadsheet headers to reports.

All rows are made up for the test.
"""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import weekly
from cohortlens.plans.pipeline import ReportPipeline
from cohortlens.sources.exports import ExportLocations, read_spend_export

HEADER = (
    "Date,Tracker,Network,Campaign,Adgroup,Creative,Days after Install,Cohort Size,Paying Users,"
    "Sessions,Revenue,Revenue Total,Time Spent,Lifetime Value,Country,Retained Users,Paying User Size"
)

# (id, date, os, network, campaign, adgroup, country, age, size, revenue); invented rows.
COHORTS = [
    ("c1", "2018-07-14", "iOS", "Paid:Video:Vungle", "alpha_12_34", "pub_a", "us", 0, 200, "100"),
    ("c2", "2018-07-14", "iOS", "Paid:Video:Vungle", "alpha_12_34", "pub_a", "us", 1, 200, "50"),
    ("c3", "2018-07-14", "iOS", "Paid:Video:Vungle", "alpha_12_34", "pub_a", "us", 3, 200, "40"),
    ("c4", "2018-07-14", "iOS", "Paid:Video:Vungle", "alpha_12_34", "pub_a", "us", 7, 200, "100"),
    ("c5", "2018-07-14", "iOS", "Paid:Video:Vungle", "alpha_12_34", "pub_a", "us", 8, 200, "10"),
    ("c6", "2018-07-14", "iOS", "Paid:Video:Vungle", "alpha_12_34", "pub_b", "us", 0, 100, "0"),
    ("c7", "2018-07-14", "iOS", "Paid:Video:Vungle", "alpha_12_34", "pub_b", "us", 7, 100, "0"),
    ("c8", "2018-07-14", "iOS", "Paid:Video:Vungle", "alpha_12_34", "pub_c", "us", 7, 200, "20"),
    ("c9", "2018-07-10", "iOS", "Organic", "none", "pub_a", "us", 0, 900, "500"),
    ("c10", "2018-07-15", "android", "Paid:Video:AdColony", "beta", "", "de", 3, 40, "20"),
    ("c11", "2018-07-16", "android", "Paid:Video:Unity", "gamma_1", "pub_a", "de", 0, 50, ""),
]

SPEND = """Date,Source,OS,Country,Campaign,Cost,Impressions,Clicks,Installs,eCPI,CTR,CVR
2018-07-14,Vungle,iOS,United States,alpha,600,0,0,300,0,0,0
2018-07-15,AdColony,Android,Germany,Game of Thrones: Conquest Android beta,80,0,0,0,0,0,0
2018-07-21,AppLovin,iOS,Germany,delta,999,0,0,10,0,0,0
"""

COUNTRIES = 'Singular,Country \nUnited States,us\nGermany,de\n'


def _cohort_csv(os_name: str) -> str:
    lines = [HEADER]
    for cid, date, os_, net, camp, adgroup, country, age, size, rev in COHORTS:
        if os_ != os_name:
            continue
        lines.append(f"{date},{cid},{net},{camp},{adgroup},cr,{age},{size},0,0,{rev},0,0,0,{country},0,0")
    return "\n".join(lines) + "\n"


@pytest.fixture()
def golden(spark, scratch):
    files = {
        "cohort_ios.csv": _cohort_csv("iOS"),
        "cohort_android.csv": _cohort_csv("android"),
        "ad_spend.csv": SPEND,
        "country_map.csv": COUNTRIES,
    }
    for name, text in files.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    return ExportLocations.in_folder(scratch, format="csv")


def _by(rows, key):
    return {r[key]: r for r in rows}


def test_campaign_report(spark, golden):
    rows = _by(ReportPipeline.from_locations(spark, golden).campaign_report.collect(), "network")
    assert set(rows) == {"Paid:Video:Vungle", "Paid:Video:AdColony", "Paid:Video:Unity"}
    v = rows["Paid:Video:Vungle"]
    assert v.cost == 600
    assert (v.cohort_day_0, v.cohort_day_3, v.cohort_day_7) == (300, 200, 500)
    assert [round(x, 9) for x in (v.d1_net_revenue, v.d3_net_revenue, v.d7_net_revenue)] == [105, 133, 217]
    assert [round(x, 9) for x in (v.d1_arpu, v.d3_arpu, v.d7_arpu, v.d180_arpu)] == [0.175, 0.14, 0.14, 1.75]
    assert v.average_cpi == 2 and v.average_ecpi_check == 2
    a = rows["Paid:Video:AdColony"]
    assert a.cost == 80 and (a.cohort_day_0, a.cohort_day_3, a.cohort_day_7) == (0, 40, 0)
    assert a.d1_arpu is None and round(a.d3_arpu, 9) == 0.35 and a.d7_arpu is None
    assert math.isinf(a.average_cpi) and math.isinf(a.average_ecpi_check)
    u = rows["Paid:Video:Unity"]
    assert u.cost is None and u.cohort_day_0 == 50 and u.d1_arpu == 0
    assert u.d3_arpu is None and u.average_cpi is None


def test_publisher_report(spark, golden):
    rows = ReportPipeline.from_locations(spark, golden).publisher_report.collect()
    assert len(rows) == 5
    cpi = {(r.network, r.adgroup): r.average_cpi for r in rows}
    assert cpi[("Paid:Video:Vungle", "pub_a")] == 3
    assert cpi[("Paid:Video:Vungle", "pub_b")] == 6
    assert math.isinf(cpi[("Paid:Video:Vungle", "pub_c")])
    assert ("Paid:Video:AdColony", "0") in cpi


def test_decisions(spark, golden):
    decided = ReportPipeline.from_locations(spark, golden).decided
    rows = {r.tracker: r for r in decided.collect() if r.tracker is not None}
    spend_only = [r for r in decided.collect() if r.tracker is None]
    assert len(rows) == 10 and len(spend_only) == 1
    assert (rows["c7"].status, rows["c7"].bucket, rows["c7"].purchase) == ("Pause", "Blacklist", 0)
    assert (rows["c8"].status, rows["c8"].bucket, rows["c8"].above_75_bid) == ("Pause", "Blacklist", 0)
    assert rows["c10"].bucket == "RON"
    for cid in ("c1", "c2", "c3", "c4"):
        assert (rows[cid].status, rows[cid].above_125_bid, rows[cid].bucket) == ("Live", 1, "Greylist")
    assert (spend_only[0].status, spend_only[0].bucket) == ("Live", "Greylist")
    assert math.isinf(rows["c1"].d7_arpu) and round(rows["c4"].d7_arpu, 9) == 0.35


def test_date_range_and_published_outputs(spark, golden, scratch):
    out = os.path.join(scratch, "published")
    paths = weekly.publish_weekly_report(spark, golden, out)
    dates = spark.read.parquet(paths[weekly.DATES_OUTPUT]).collect()
    assert [(str(r.date_start), str(r.date_end)) for r in dates] == [("2018-07-14", "2018-07-16")]
    campaign = spark.read.parquet(paths[weekly.CAMPAIGN_OUTPUT])
    assert campaign.count() == 3
    assert campaign.where(F.col("campaign_uni") == "Game of Thrones: Conquest Android beta").count() == 1


def test_a_large_csv_export_is_read_by_several_tasks(spark, scratch):
    header, row = SPEND.splitlines()[:2]
    with open(f"{scratch}/big.csv", "w") as f:
        f.write("\n".join([header, *[row] * 40_000]) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500000")
    try:
        rows = read_spend_export(spark, f"{scratch}/big.csv", "csv")
        assert rows.rdd.getNumPartitions() > 3 and rows.count() == 40_000
        assert read_spend_export(spark, f"{scratch}/big.csv", "csv", multi_line=True).rdd.getNumPartitions() == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_line_breaks_inside_quotes_need_multi_line(spark, scratch):
    with open(f"{scratch}/quoted.csv", "w") as f:
        f.write('Campaign,Cost\n"two\nlines",3\n')
    (row,) = read_spend_export(spark, f"{scratch}/quoted.csv", "csv", multi_line=True).collect()
    assert (row.campaign, row.cost) == ("two\nlines", 3.0)
