"""Stored tables survive stops, restatements and late exports; streams take exports stored as folders."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import queries as q
from cohortlens.plans import weekly
from cohortlens.operators.current import current_spend
from cohortlens.sources import tables, validate
from cohortlens.sources.exports import ExportLocations
from cohortlens.sources.tables import VersionedTable
from cohortlens.streaming import ingest

EXPORTS = ("cohort_ios", "cohort_android", "ad_spend", "country_map")


def _bag(df):
    return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_a_stop_before_publishing_loses_nothing(spark, sf_small, scratch, monkeypatch):
    rows = validate.valid_spend_rows(q.pipeline(spark, sf_small).raw.spend)
    table = weekly.spend_table(spark, f"{scratch}/t")
    table.merge(rows.where("cost > 50"))
    before = _bag(table.read())
    with monkeypatch.context() as m:
        m.setattr(VersionedTable, "write_next", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.merge(rows)
    assert _bag(table.read()) == before
    table.merge(rows)
    table.merge(rows.where("cost > 50"))  # a batch that arrives again, after a later one
    assert _bag(table.read()) == _bag(q.spend_latest_upsert(spark, sf_small))
    day = next(iter(table._published()[0]))
    assert len(table.read({day}).inputFiles()) < len(table.read().inputFiles())


def test_a_batch_without_valid_rows_leaves_a_readable_table(spark, sf_small, scratch):
    table = weekly.spend_table(spark, f"{scratch}/t")
    table.merge(validate.valid_spend_rows(q.pipeline(spark, sf_small).raw.spend).limit(0))
    assert table.exists() and table.read().count() == 0


def test_a_date_restated_to_an_excluded_network_leaves_the_report(spark, sf_small, scratch):
    raw = q.pipeline(spark, sf_small).raw
    cohorts, nothing = raw.cohorts.where("date = '2018-07-04'"), raw.spend.limit(0)
    refresher = weekly.ReportRefresher(spark, scratch, raw.countries)
    refresher.refresh(cohorts, nothing)
    assert refresher.report().count() > 0
    later = F.col("exported_at") + F.expr("interval 90 days")
    refresher.refresh(cohorts.withColumns({"network": F.lit("Organic"), "exported_at": later}), nothing)
    assert refresher.report().count() == 0
    newest = refresher.last_exported_at().first()
    refresher.refresh(cohorts, nothing)  # the old batch again
    assert refresher.report().count() == 0 and refresher.last_exported_at().first() == newest


def test_streams_take_folder_exports_in_several_batches(spark, sf_small, scratch):
    for name in EXPORTS[:3]:
        spark.read.parquet(f"{sf_small}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/in/{name}.parquet")
    landing = ingest.LandingFiles(f"{scratch}/in", max_files_per_trigger=2)
    ingest.start_cohort_upsert(spark, landing, f"{scratch}/t", f"{scratch}/q", f"{scratch}/c").awaitTermination()
    assert _bag(weekly.cohort_table(spark, f"{scratch}/t").read()) == _bag(q.cohort_latest_upsert(spark, sf_small))


def test_a_large_date_is_merged_by_several_tasks(spark, sf_small, scratch, monkeypatch):
    monkeypatch.setattr(tables, "TASK_ROWS", 40, raising=False)
    rows = validate.valid_spend_rows(q.pipeline(spark, sf_small).raw.spend).withColumn("date", F.lit("2018-07-04").cast("date"))
    table = weekly.spend_table(spark, scratch)
    table.merge(rows.where("cost > 50"))
    table.merge(rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table.merge(rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(table.read().inputFiles()) > 1
    keys = [*weekly.SPEND_KEY, "exported_at"]
    assert _bag(table.read().select(*keys)) == _bag(current_spend(rows).select(*keys))


def test_a_stream_reads_and_checks_each_row_once(spark, sf_small, scratch, monkeypatch):
    seen, tag = spark.sparkContext.accumulator(0), validate.tag_spend_rows

    def counted(reason):
        seen.add(1)
        return reason

    count = F.udf(counted, "string").asNondeterministic()
    monkeypatch.setattr(validate, "tag_spend_rows", lambda rows: tag(rows).withColumn("reason", count("reason")))
    ingest.start_spend_upsert(
        spark, ingest.LandingFiles(sf_small), f"{scratch}/t", f"{scratch}/q", f"{scratch}/c"
    ).awaitTermination()
    assert seen.value == q.pipeline(spark, sf_small).raw.spend.count()


def test_publishing_empty_exports(spark, sf_small, scratch):
    for name in EXPORTS:
        spark.read.parquet(f"{sf_small}/{name}.parquet").limit(0).write.parquet(f"{scratch}/in/{name}.parquet")
    exports = ExportLocations.in_folder(f"{scratch}/in")
    assert weekly.weekly_video_report(spark, exports, f"{scratch}/out").count() == 0
    counts = {r.output: r.rows for r in weekly.report_publish(spark, exports, f"{scratch}/out").collect()}
    assert counts == {"sort by date": 0, "sorted with pubs": 0, "dates": 1}


def test_published_files_are_sorted(spark, sf_small, scratch):
    paths = weekly.publish_weekly_report(spark, ExportLocations.in_folder(sf_small), scratch)
    for folder, _, files in os.walk(paths[weekly.PUBLISHER_OUTPUT]):
        for file in (f for f in files if f.endswith(".parquet")):
            keys = [tuple(r) for r in spark.read.parquet(f"{folder}/{file}").select("network", "os", "country", "campaign_uni", "adgroup").collect()]
            assert keys == sorted(keys)
            break
