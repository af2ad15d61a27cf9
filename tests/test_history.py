"""Stored history of tracker attributes and the validation table; the rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import Counter

from pyspark.sql import functions as F

from cohortlens.operators.current import tracker_dimension_history
from cohortlens.plans import history
from cohortlens.plans import queries as q
from cohortlens.sources.tables import list_children
from cohortlens.plans import weekly
from cohortlens.sources import validate


def bag(df):
    return Counter(map(tuple, df.collect()))


def seen(spark, *rows):
    """(tracker, hour, network) as cohort rows."""
    at = lambda hour: dt.datetime(2018, 7, 1) + dt.timedelta(hours=hour)
    return spark.createDataFrame(
        [("iOS", t, n, "c", None, "x", at(h)) for t, h, n in rows],
        "os string, tracker string, network string, campaign string, adgroup string, creative string, exported_at timestamp",
    )


def test_batches_in_any_order_equal_one_rebuild(spark, scratch):
    batches = [
        seen(spark, ("a", 0, "x"), ("a", 30, "x"), ("b", 0, None), ("a", 90, "y")),
        seen(spark, ("a", 20, "z"), ("b", 50, None), ("c", 5, "x")),  # splits the first version of a
        seen(spark, ("a", 100, "x"), ("b", 50, "x"), ("a", 30, "w")),  # two values at one time
    ]
    whole = bag(tracker_dimension_history(batches[0].union(batches[1]).union(batches[2])))
    assert len(whole) == 9
    for i, order in enumerate(itertools.permutations(range(3))):
        kept = history.TrackerHistory(spark, f"{scratch}/{i}")
        for n in order:
            kept.merge(batches[n])
        if i == 0:
            kept.merge(batches[1])  # again
            kept.merge(batches[1].limit(0))
        assert bag(kept.read()) == whole


def shuffled_rows(plan):
    """Rows that the exchanges of an executed plan wrote."""
    own = plan.metrics().get("shuffleRecordsWritten")
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    return (own.get().value() if own.isDefined() else 0) + sum(map(shuffled_rows, children))


def test_rows_of_steady_trackers_are_not_shuffled(spark):
    at = F.timestamp_seconds(F.col("id") * 4000)
    rows = spark.range(0, 20_000, 1, 4).select(
        F.lit("iOS").alias("os"),
        F.concat(F.lit("t"), F.col("id") % 5).alias("tracker"),
        F.when(F.col("id") >= 10_000, "later").alias("network"),
        *[F.lit(c).alias(c) for c in ("campaign", "adgroup", "creative")],
        at.alias("exported_at"),
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = tracker_dimension_history(rows)
        assert len(found.collect()) == 10
        assert shuffled_rows(found._jdf.queryExecution().executedPlan()) < 500
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_history_of_the_exports_merged_by_month(spark, odd_dir, scratch):
    rows = q.pipeline(spark, odd_dir).raw.cohorts
    kept = history.TrackerHistory(spark, scratch)
    for month in (8, 7, 9, 6, 10):
        kept.merge(rows.where(F.month("exported_at") == month))
    rest = rows.where(~F.month("exported_at").isin(6, 7, 8, 9, 10))
    kept.merge(rest)
    assert bag(kept.read()) == bag(q.tracker_dimension_history(spark, odd_dir))


def test_violations_are_replaced_by_date(spark, odd_dir, scratch):
    table = history.violations_table(spark, scratch)
    current = q.cohort_latest_upsert(spark, odd_dir)
    found = history.record_violations(current, table)
    whole = bag(found)
    day = found.agg(F.min("date")).first()[0]
    assert bag(history.record_violations(current, table, [day])) == whole
    sound = current.withColumns({"retained_users": F.lit(0), "paying_user_size": F.lit(0), "revenue_total": F.lit(0.0), "cohort_size": F.lit(1)})
    left = history.record_violations(sound, table, [day])
    assert bag(left) == Counter({r: n for r, n in whole.items() if r[2] != day})


def test_a_long_running_job_removes_what_it_replaced(spark, sf_small, scratch):
    rows = validate.valid_spend_rows(q.pipeline(spark, sf_small).raw.spend).where("date < '2018-06-04'")
    table = weekly.spend_table(spark, scratch)
    for _ in range(4):
        table.merge(rows)
        before = table.read()
    held = [n for f in list_children(spark, f"{scratch}/data") for n in list_children(spark, f"{scratch}/data/{f}") if "=" in n]
    days = rows.select("date").distinct().count()
    assert len(held) == 2 * days  # the current rows and those a reader may still hold
    later = weekly.spend_table(spark, scratch)  # another run doesn't remove them
    later.merge(rows)
    later.merge(rows)
    assert before.count() == table.read().count()
