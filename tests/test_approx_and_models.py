"""Approximate answers within their stated bounds; samples reproducible; models beat chance."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cohortlens.functions.columns import is_finite
from cohortlens.operators import models
from cohortlens.plans import queries as q


def test_approx_distinct_trackers_within_five_percent(spark, odd_dir):
    est = {(r.date, r.network): r for r in q.approx_distinct_trackers(spark, odd_dir).collect()}
    cohorts = q.pipeline(spark, odd_dir).cohorts
    exact = cohorts.groupBy("date", "network").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("os", "tracker").alias("trackers"),
        F.count_distinct("country").alias("countries"),
    )
    for r in exact.collect():
        e = est[(r.date, r.network)]
        assert e.rows == r.rows
        assert abs(e.trackers_est - r.trackers) <= 0.05 * r.trackers and e.trackers_est >= 1
        assert abs(e.countries_est - r.countries) <= 0.05 * r.countries and e.countries_est >= 1
    assert len(est) == exact.count()


def test_cpi_quantiles_rank_bounds(spark, odd_dir):
    spend = q.pipeline(spark, odd_dir).spend.where(is_finite("spend_cpi"))
    values = {}
    for r in spend.select("network", "os", "spend_cpi").collect():
        values.setdefault((r.network, r.os), []).append(r.spend_cpi)
    out = q.cpi_quantiles(spark, odd_dir).collect()
    assert len(out) == len(values)
    for r in out:
        vals = sorted(values[(r.network, r.os)])
        n = len(vals)
        assert r.rows == n and r.min_cpi == vals[0] and r.max_cpi == vals[-1]
        for qq, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(qq * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= math.ceil(0.01 * n)


def test_stratified_sample_is_reproducible_and_bounded(spark, odd_dir):
    a = q.stratified_cohort_sample(spark, odd_dir, seed=5)
    b = q.stratified_cohort_sample(spark, odd_dir, seed=5)
    rows_a = Counter(tuple(r) for r in a.collect())
    assert rows_a == Counter(tuple(r) for r in b.collect())
    cohorts = q.pipeline(spark, odd_dir).cohorts.select(*a.columns)
    population = Counter(tuple(r) for r in cohorts.collect())
    assert not (rows_a - population), "the sample must be a sub-multiset of the rows"
    per_network = Counter(r[0] for r in population.elements())
    kept = Counter(r[0] for r in rows_a.elements())
    for net, n in per_network.items():
        assert kept[net] >= 1
        assert abs(kept[net] - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    shuffled = q.pipeline(spark, odd_dir).cohorts.repartition(7)
    from cohortlens.operators.approx import stratified_sample

    assert Counter(tuple(r) for r in stratified_sample(shuffled, 5).collect()) == rows_a


def test_heavy_campaigns_contains_every_heavy_one(spark, odd_dir):
    got = {(r.network, r.campaign_uni): r for r in q.approx_heavy_campaigns(spark, odd_dir).collect()}
    day0 = q.pipeline(spark, odd_dir).cohorts.where(F.col("days_after_install") == 0)
    exact = {(r.network, r.campaign_uni): r.n for r in day0.groupBy("network", "campaign_uni").agg(
        F.sum("cohort_size").alias("n")).collect()}
    total = sum(exact.values())
    for key, n in exact.items():
        if n >= 0.01 * total:
            assert key in got
        if n < 0.009 * total:
            assert key not in got
    for key, r in got.items():
        assert abs(r.installs_est - exact[key]) <= 0.001 * total and r.total_installs == total


def test_ltv_curve_fit_matches_numpy(spark, odd_dir):
    curve = {}
    for r in q.cumulative_arpu_curve(spark, odd_dir).collect():
        if r.cumulative_arpu is not None and r.cumulative_arpu > 0 and 1 <= r.days_after_install <= 30:
            curve.setdefault(r.network, []).append((r.days_after_install, r.cumulative_arpu))
    fits = {r.network: r for r in q.ltv_curve_fit(spark, odd_dir).collect()}
    for net, pts in curve.items():
        if len(pts) < 3 or len({d for d, _ in pts}) < 2:
            assert net not in fits
            continue
        x = np.log1p([d for d, _ in pts])
        y = np.log([v for _, v in pts])
        b, c = np.polyfit(x, y, 1)
        f = fits[net]
        assert f.points == len(pts)
        assert abs(f.b - b) < 1e-6 and abs(f.a - math.exp(c)) < 1e-6 * max(1, math.exp(c))
        assert abs(f.d180_fit - math.exp(c) * 181**b) < 1e-6 * max(1, f.d180_fit)


def test_payer_model_beats_base_rate_on_holdout(spark, sf_medium):
    scored = q.payer_propensity_model(spark, sf_medium).where(F.col("holdout") & F.col("label").isNotNull())
    rows = scored.select("label", "prediction").collect()
    assert len(rows) > 100
    accuracy = sum(r.label == r.prediction for r in rows) / len(rows)
    base = max(sum(r.label for r in rows), sum(1 - r.label for r in rows)) / len(rows)
    assert accuracy > base


def test_d30_model_beats_mean_on_holdout(spark, sf_medium):
    rows = q.d30_revenue_model(spark, sf_medium).where(
        F.col("holdout") & F.col("label").isNotNull()
    ).select("label", "prediction").collect()
    assert len(rows) > 50
    y = np.array([r.label for r in rows])
    p = np.array([r.prediction for r in rows])
    assert np.mean((y - p) ** 2) < np.mean((y - y.mean()) ** 2)


def test_campaign_clusters_cover_every_campaign(spark, sf_small):
    clusters = q.campaign_clusters(spark, sf_small)
    curves = q.pipeline(spark, sf_small).cohorts.select("network", "campaign_uni").distinct()
    assert clusters.count() == curves.count()
    assert clusters.where(F.col("cluster").isNull()).count() == 0


def test_campaign_clusters_tell_good_from_bad_and_young_from_dead(spark):
    """Made-up campaigns: good ones keep half their users, bad ones none; some are only a day old."""
    rows = [
        ("n", f"{kind}{i}{'y' if young else ''}", day, 100, (50 if kind == "good" else 1) + i, (80.0 if kind == "good" else 1.0) + i)
        for kind in ("good", "bad") for i in range(6) for young in (False, True) for day in ((1,) if young else (1, 3, 7, 14, 30))
    ]
    cohorts = spark.createDataFrame(
        rows, "network string, campaign_uni string, days_after_install long, cohort_size long, retained_users long, revenue_total double"
    )
    spend = spark.createDataFrame([], "network string, campaign_uni string, cost double, installs long")
    found = models.campaign_clusters(cohorts, spend, k=3).collect()
    grown = {r.campaign_uni: r.cluster for r in found if not r.campaign_uni.endswith("y")}
    good, bad = ({c for n, c in grown.items() if n.startswith(kind)} for kind in ("good", "bad"))
    assert len(good) == len(bad) == 1 and good != bad
    young = {r.campaign_uni: r for r in found if r.campaign_uni.endswith("y")}
    assert young["good0y"].retention_d30 is None and young["good0y"].cluster not in bad
