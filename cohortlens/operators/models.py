"""Curve fits and models over cohort rows.

``ltv_curve_fit`` is closed-form least squares on aggregated curve points.
The models use Spark ML estimators on one feature row per cohort, built with
a grouped conditional aggregation (one shuffle, combined map-side). Training
and scoring sets are split by a hash of the cohort key, so the split is
reproducible and independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COHORT_KEY: tuple[str, ...] = ("os", "tracker", "date", "country")


def ltv_curve_fit(curve: DataFrame, min_points: int = 3, max_age: int = 30) -> DataFrame:
    """Fit cumulative ARPU = a * (1 + age)^b per network by least squares in log space.

    ``curve`` has network, days_after_install and cumulative_arpu (one row
    per network and age). Points are ages 1..``max_age`` with positive ARPU.
    """
    pts = curve.where(
        (F.col("days_after_install") >= 1)
        & (F.col("days_after_install") <= max_age)
        & (F.col("cumulative_arpu") > 0)
    ).select(
        "network",
        F.log1p(F.col("days_after_install").cast("double")).alias("x"),
        F.log(F.col("cumulative_arpu")).alias("y"),
        "days_after_install",
    )
    fit = pts.groupBy("network").agg(
        F.count(F.lit(1)).alias("points"),
        F.count_distinct("days_after_install").alias("_ages"),
        F.regr_slope("y", "x").alias("b"),
        F.regr_intercept("y", "x").alias("_c"),
        F.regr_r2("y", "x").alias("_r2"),
        F.var_pop("y").alias("_var_y"),
    )
    fit = fit.where((F.col("points") >= min_points) & (F.col("_ages") >= 2))
    a = F.exp(F.col("_c"))
    return fit.select(
        "network",
        F.col("points").cast("long").alias("points"),
        a.alias("a"),
        "b",
        (a * F.pow(F.lit(8.0), F.col("b"))).alias("d7_fit"),
        (a * F.pow(F.lit(181.0), F.col("b"))).alias("d180_fit"),
        F.when(F.col("_var_y") > 0, F.col("_r2")).alias("r2"),
    )


def cohort_features(cohorts: DataFrame) -> DataFrame:
    """One row per cohort (os, tracker, date, country) with early and later results.

    Day-0 values, cumulative revenue at days 0-3 and 30, and whether the
    cohort had a paying user by day 7.
    """
    age = F.col("days_after_install")

    def at(day: int, column: str) -> F.Column:
        return F.max(F.when(age == day, F.col(column)))

    rows = cohorts.where(F.col("date").isNotNull())
    return rows.groupBy(*COHORT_KEY).agg(
        F.first("network").alias("network"),
        F.max("cohort_size").alias("cohort_size"),
        at(0, "retained_users").alias("d0_retained"),
        at(0, "paying_user_size").alias("d0_payers"),
        at(0, "sessions").alias("d0_sessions"),
        at(0, "time_spent").alias("d0_time_spent"),
        at(0, "revenue_total").alias("d0_revenue_total"),
        at(1, "revenue_total").alias("d1_revenue_total"),
        at(2, "revenue_total").alias("d2_revenue_total"),
        at(3, "revenue_total").alias("d3_revenue_total"),
        at(7, "paying_user_size").alias("d7_payers"),
        at(30, "revenue_total").alias("d30_revenue_total"),
    )


def _holdout(df: DataFrame, test_share: float, seed: int) -> F.Column:
    h = F.pmod(F.xxhash64(*[F.col(c) for c in COHORT_KEY], F.lit(seed)), F.lit(1000))
    return h < F.lit(int(test_share * 1000))


def payer_propensity(cohorts: DataFrame, test_share: float = 0.2, seed: int = 7) -> DataFrame:
    """Logistic regression: will a cohort have a paying user by day 7, from day-0 results?

    Trains on cohorts outside the hash holdout that have both day 0 and day
    7; scores every cohort with day-0 results. Output per cohort: the
    features, ``label`` (null when day 7 is not yet known), ``probability``,
    ``prediction`` and ``holdout``.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    feats = cohort_features(cohorts).where(F.col("d0_retained").isNotNull())
    cols = ["cohort_size", "d0_retained", "d0_payers", "d0_sessions", "d0_time_spent", "d0_revenue_total"]
    data = feats.fillna(0, subset=cols).withColumns(
        {
            "label": F.when(F.col("d7_payers").isNotNull(), (F.col("d7_payers") > 0).cast("double")),
            "holdout": _holdout(feats, test_share, seed),
        }
    )
    assembled = VectorAssembler(inputCols=cols, outputCol="features").transform(data)
    train = assembled.where(~F.col("holdout") & F.col("label").isNotNull())
    model = LogisticRegression(maxIter=50, regParam=0.01, standardization=True).fit(train)
    scored = model.transform(assembled)
    return scored.select(
        *COHORT_KEY,
        "network",
        *cols,
        "label",
        _positive_probability().alias("probability"),
        "prediction",
        "holdout",
    )


def _positive_probability() -> F.Column:
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col("probability")).getItem(1)


def d30_revenue(cohorts: DataFrame, test_share: float = 0.2, seed: int = 11) -> DataFrame:
    """Linear regression of a cohort's day-30 cumulative revenue on its first three days.

    Trains on matured cohorts outside the holdout; scores every cohort that
    has days 0-3. Output per cohort: inputs, ``label`` (null when day 30 is
    not reached), ``prediction`` and ``holdout``.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    cols = ["cohort_size", "d0_revenue_total", "d1_revenue_total", "d2_revenue_total", "d3_revenue_total"]
    feats = cohort_features(cohorts)
    data = feats.where(F.col("d3_revenue_total").isNotNull()).fillna(0.0, subset=cols)
    data = data.withColumns(
        {"label": F.col("d30_revenue_total").cast("double"), "holdout": _holdout(data, test_share, seed)}
    )
    assembled = VectorAssembler(inputCols=cols, outputCol="features").transform(data)
    train = assembled.where(~F.col("holdout") & F.col("label").isNotNull())
    model = LinearRegression(maxIter=50, regParam=0.0, elasticNetParam=0.0).fit(train)
    return model.transform(assembled).select(*COHORT_KEY, "network", *cols, "label", "prediction", "holdout")


CURVE_DAYS: tuple[int, ...] = (1, 3, 7, 14, 30)


def campaign_curves(cohorts: DataFrame, spend: DataFrame, net_share: float = 0.7) -> DataFrame:
    """Retention, cumulative net ARPU on days 1, 3, 7, 14 and 30, and CPI per campaign.

    A value is null where the campaign has no cohorts of that age yet, or no
    spend with installs.
    """
    age = F.col("days_after_install")
    aggs = []
    for d in CURVE_DAYS:
        on = age == d
        size = F.sum(F.when(on, F.col("cohort_size")))
        aggs.append(F.try_divide(F.sum(F.when(on, F.col("retained_users"))), size).alias(f"retention_d{d}"))
        aggs.append(F.try_divide(F.lit(net_share) * F.sum(F.when(on, F.col("revenue_total"))), size).alias(f"arpu_d{d}"))
    costs = spend.groupBy("network", "campaign_uni").agg(F.try_divide(F.sum("cost"), F.sum("installs")).alias("cpi"))
    return cohorts.groupBy("network", "campaign_uni").agg(*aggs).join(costs, ["network", "campaign_uni"], "left")


def campaign_clusters(cohorts: DataFrame, spend: DataFrame, k: int = 4, seed: int = 3, max_iter: int = 50) -> DataFrame:
    """Segment campaigns by their retention and revenue curves and their cost per install with k-means.

    What a campaign has not reached yet is taken as the median of the others,
    so that young campaigns aren't mistaken for ones that lost all users.
    Features are standardized; k-means iterates until centers move less
    than its tolerance or ``max_iter`` is reached. Output per campaign: the
    curve values, ``cluster`` and ``distance`` to its center.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    curves = campaign_curves(cohorts, spend)
    cols = [c for c in curves.columns if c.startswith(("retention_", "arpu_", "cpi"))]
    known = curves.agg(*[F.count(c).alias(c) for c in cols]).first()
    used = [c for c in cols if known[c]]
    filled = [f"_{c}" for c in used]
    pipe = Pipeline(
        stages=[
            Imputer(inputCols=used, outputCols=filled, strategy="median"),
            VectorAssembler(inputCols=filled, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-6, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipe.fit(curves)
    centers = model.stages[-1].clusterCenters()
    scored = model.transform(curves)
    center_arrays = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centers])
    feats = vector_to_array(F.col("features"))
    own = F.element_at(center_arrays, F.col("cluster") + 1)
    distance = F.sqrt(
        F.aggregate(
            F.zip_with(feats, own, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v
        )
    )
    return scored.select("network", "campaign_uni", *cols, F.col("cluster").cast("int"), distance.alias("distance"))
