"""Cheap approximate answers and reproducible samples over cohort and spend rows.

All of them are single aggregations with mergeable partial state
(HyperLogLog++ sketches, quantile summaries, sums), so a hot network or
campaign is combined map-side and never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import is_finite


def approx_distinct_trackers(cohorts: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Rows (exact) and estimated distinct (os, tracker) pairs and countries per date and network.

    HyperLogLog++ with a relative standard deviation of ``rsd``; at 0.005
    a 5% error is ten standard deviations away. In a group of under 20 values
    a single hash collision exceeds 5%; the larger sketch makes that rare.
    """
    return cohorts.groupBy("date", "network").agg(
        F.count(F.lit(1)).alias("rows"),
        F.greatest(F.approx_count_distinct(F.struct("os", "tracker"), rsd), F.lit(1)).cast("long").alias(
            "trackers_est"
        ),
        F.greatest(F.approx_count_distinct("country", rsd), F.lit(1)).cast("long").alias("countries_est"),
    )


def cpi_quantiles(spend: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of cost per install per network and OS.

    ``percentile_approx`` returns values of the data whose rank is within
    rows / ``accuracy`` of the requested rank.
    """
    rows = spend.where(is_finite("spend_cpi"))
    agg = rows.groupBy("network", "os").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("spend_cpi").alias("min_cpi"),
        F.percentile_approx("spend_cpi", [0.5, 0.9, 0.99], accuracy).alias("_q"),
        F.max("spend_cpi").alias("max_cpi"),
    )
    return agg.select(
        "network",
        "os",
        "rows",
        "min_cpi",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
        "max_cpi",
    )


SAMPLE_COLUMNS: tuple[str, ...] = (
    "network",
    "os",
    "tracker",
    "date",
    "country",
    "days_after_install",
    "cohort_size",
    "revenue",
)

_UNIT = 1 << 30


def stratified_sample(
    cohorts: DataFrame, seed: int, fraction: float = 0.01, columns: tuple[str, ...] = SAMPLE_COLUMNS
) -> DataFrame:
    """A reproducible Bernoulli sample of rows per network, at least one row per network.

    Each row is kept when a hash of its values, its copy number among equal
    rows, and the seed falls below ``fraction``: the choice depends only on
    the data and the seed, never on row order or partitioning, and equal
    rows are decided independently. Equal rows are counted with a grouped
    aggregation first, so repeats cost one row each in the shuffle.
    """
    copies = cohorts.select(*columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    exploded = copies.select(*columns, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    draw = F.pmod(F.xxhash64(*[F.col(c) for c in columns], F.col("_copy"), F.lit(seed)), F.lit(_UNIT))
    scored = exploded.withColumn("_draw", draw)
    kept = scored.where(F.col("_draw") < F.lit(int(fraction * _UNIT)))
    # A network whose rows all missed the draw keeps its lowest-scoring row.
    smallest = scored.groupBy("network").agg(F.min_by(F.struct(*columns), F.col("_draw")).alias("_row"))
    covered = kept.select(F.col("network").alias("_n")).distinct()
    missing = smallest.join(covered, smallest["network"].eqNullSafe(covered["_n"]), "left_anti")
    fallback = missing.select(*[F.col(f"_row.{c}").alias(c) for c in columns])
    return kept.select(*columns).unionByName(fallback)


def approx_heavy_campaigns(cohorts: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Campaigns bringing at least ``threshold`` of all day-0 installs.

    One pass: installs are summed per campaign with map-side partial
    aggregation (each task sends one row per campaign it saw), which is
    exact and cheaper than a sketch when campaigns are far fewer than rows.
    The grand total is a scalar subquery over the same partial sums.
    """
    day0 = cohorts.where(F.col("days_after_install") == 0)
    per_campaign = day0.groupBy("network", "campaign_uni").agg(F.sum("cohort_size").alias("installs_est"))
    total = per_campaign.agg(F.sum("installs_est")).scalar()
    return per_campaign.select(
        "network",
        "campaign_uni",
        F.col("installs_est").cast("long").alias("installs_est"),
        total.cast("long").alias("total_installs"),
    ).where(F.col("installs_est") >= F.lit(threshold) * F.col("total_installs")).withColumn(
        "share_est", F.col("installs_est") / F.col("total_installs")
    )
