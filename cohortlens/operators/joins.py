"""Joins of the cohort report.

``cohort_spend_join`` is a full outer match of cohort rows to spend rows. It
is planned as two skew-tolerant pieces instead of one full outer join:

* cohort LEFT JOIN spend gives every matched pair and every unmatched cohort
  row. A hot campaign cell on the cohort side stays splittable here:
  adaptive execution can split a skewed left side of a left outer join, and
  broadcast the spend side when its measured size is small.
* spend LEFT ANTI JOIN (distinct cohort keys) gives the unmatched spend rows.
  The distinct keys are pre-aggregated map-side, so a hot key costs one row.

A sort-merge full outer join cannot split a skewed key, which at scale puts a
whole hot campaign cell in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JOIN_KEYS: tuple[str, ...] = ("date", "network", "os", "campaign_uni")

JOINED_COLUMNS: tuple[str, ...] = (
    "date",
    "network",
    "os",
    "campaign_uni",
    "country",
    "country_code",
    "tracker",
    "cohort_campaign",
    "adgroup",
    "creative",
    "days_after_install",
    "weeks_after_install",
    "cohort_size",
    "paying_users",
    "sessions",
    "revenue",
    "revenue_total",
    "time_spent",
    "lifetime_value",
    "retained_users",
    "paying_user_size",
    "source",
    "country_full",
    "spend_campaign",
    "cost",
    "impressions",
    "clicks",
    "installs",
    "ecpi",
    "ctr",
    "cvr",
    "spend_cpi",
)

COHORT_SIDE = (
    "tracker",
    "cohort_campaign",
    "adgroup",
    "creative",
    "country",
    "days_after_install",
    "weeks_after_install",
    "cohort_size",
    "paying_users",
    "sessions",
    "revenue",
    "revenue_total",
    "time_spent",
    "lifetime_value",
    "retained_users",
    "paying_user_size",
)

SPEND_SIDE = (
    "country_code",
    "source",
    "country_full",
    "spend_campaign",
    "cost",
    "impressions",
    "clicks",
    "installs",
    "ecpi",
    "ctr",
    "cvr",
    "spend_cpi",
)


def small_dimension(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark a dimension table for broadcast once its row count is proven small.

    Counting a dimension is one cheap job; a mapping that outgrows the bound
    is joined by shuffle instead of being copied to every task.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def match_cohorts_to_spend(cohorts: DataFrame, spend: DataFrame) -> DataFrame:
    """Full outer match of conformed cohort rows and conformed spend rows.

    Keys: date, network, os, campaign_uni, and cohort ``country`` = spend
    ``country_code``. A null on either side never matches. Every matching
    pair is one row; unmatched rows of either side appear once with the
    other side null. Adds ``has_cohort`` and ``has_spend`` flags.
    """
    c = cohorts.select(
        *JOIN_KEYS,
        "tracker",
        F.col("campaign").alias("cohort_campaign"),
        *[x for x in COHORT_SIDE if x not in ("tracker", "cohort_campaign")],
        F.lit(True).alias("has_cohort"),
    )
    s = spend.select(
        *[F.col(k).alias(f"_s_{k}") for k in JOIN_KEYS],
        "country_code",
        "source",
        "country_full",
        F.col("campaign").alias("spend_campaign"),
        "cost",
        "impressions",
        "clicks",
        "installs",
        "ecpi",
        "ctr",
        "cvr",
        "spend_cpi",
        F.lit(True).alias("has_spend"),
    )

    def on(left: DataFrame, right: DataFrame, country: str):
        cond = [left[k] == right[f"_s_{k}"] for k in JOIN_KEYS]
        return cond + [left[country] == right["country_code"]]

    with_spend = c.join(s, on(c, s, "country"), "left").select(
        *JOIN_KEYS,
        *COHORT_SIDE,
        *SPEND_SIDE,
        "has_cohort",
        F.coalesce(F.col("has_spend"), F.lit(False)).alias("has_spend"),
    )

    keys = (
        c.select(*JOIN_KEYS, "country")
        .where(F.col("date").isNotNull() & F.col("network").isNotNull() & F.col("os").isNotNull()
               & F.col("campaign_uni").isNotNull() & F.col("country").isNotNull())
        .distinct()
    )
    spend_only = s.join(keys, on(keys, s, "country"), "left_anti").select(
        *[F.col(f"_s_{k}").alias(k) for k in JOIN_KEYS],
        *[F.lit(None).cast(cohorts.schema[_cohort_name(x)].dataType).alias(x) for x in COHORT_SIDE],
        *SPEND_SIDE,
        F.lit(False).alias("has_cohort"),
        "has_spend",
    )
    return with_spend.unionByName(spend_only)


def spend_per_cell(spend: DataFrame) -> DataFrame:
    """Number of spend rows (``spend_rows``) and highest ``cost`` per date, network, OS, campaign and country.

    For analyses that aggregate cohort rows before they meet spend: a cohort
    row that matches m spend rows counts m times. Rows with a null key match
    nothing and are left out.
    """
    keys = [*JOIN_KEYS, "country"]
    rows = spend.select(*JOIN_KEYS, F.col("country_code").alias("country"), "cost").dropna(subset=keys)
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("spend_rows"), F.max("cost").alias("cost"))


def _cohort_name(joined_name: str) -> str:
    return "campaign" if joined_name == "cohort_campaign" else joined_name


def cohort_spend_join(cohorts: DataFrame, spend: DataFrame) -> DataFrame:
    """The full outer match with its published columns only."""
    return match_cohorts_to_spend(cohorts, spend).select(*JOINED_COLUMNS)
