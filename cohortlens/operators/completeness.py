"""Which cohorts the exports describe only in part."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN_COUNTRY = "zz"


def incomplete_cohorts(current_cohorts: DataFrame, last_age: int = 7) -> DataFrame:
    """Cohorts without a row for one of their first ages, and the revenue this leaves out.

    A cohort should have a row for every age from 0 to ``last_age`` that it has
    reached. The ages present are gathered as the bits of one number, so a
    cohort costs one small row however its exports are spread. The missing
    revenue is the cumulated revenue of the last row up to ``last_age``, less
    what the rows up to there add up to; refunds and restatements can make it
    negative. Rows without a known country belong to no cohort.
    """
    bit = lambda n: F.call_function("shiftleft", F.lit(1), n.cast("int"))
    known = current_cohorts.where(F.col("country") != UNKNOWN_COUNTRY)
    age = F.col("days_after_install")
    early = age <= last_age
    gap = F.max_by("revenue_total", F.when(early, age)) - F.sum(F.when(early, F.coalesce("revenue", F.lit(0.0))))
    cohorts = known.groupBy("os", "tracker", "date", "country").agg(
        F.max(age).alias("max_age"),
        F.bit_or(F.when(early, bit(age)).otherwise(0)).alias("_ages"),
        (F.round(gap, 4) + F.lit(0.0)).alias("revenue_gap"),
    )
    expected = bit(F.least("max_age", F.lit(last_age)) + 1) - 1
    missing = expected.bitwiseAND(F.bitwise_not("_ages"))
    lowest = missing.bitwiseAND(-missing)
    return cohorts.where(missing != 0).select(
        "os",
        "tracker",
        "date",
        "country",
        "max_age",
        F.bit_count(missing).cast("long").alias("missing_ages"),
        F.bit_count(lowest - 1).cast("long").alias("first_missing_age"),
        "revenue_gap",
    )
