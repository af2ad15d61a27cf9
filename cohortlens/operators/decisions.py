"""Decisions per cohort row, and what became of the publishers that were paused.

Matching cohorts to spend repeats a cohort row once per spend row it meets.
Questions about installs or revenue must count it once, yet know the worst
verdict of all its matches. ``decide_cohorts`` gives just that: of the rules
that can pause a row, only the low-bid test looks at spend, and it is
strictest at the highest cost per install. So each cell's spend is reduced to
that one value before the join, which then never repeats a cohort row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, ReportConfig
from cohortlens.functions.columns import infinite_to_null
from cohortlens.operators.joins import JOIN_KEYS
from cohortlens.operators.measures import add_decisions, add_measures

PAUSED = "Blacklist"
PUBLISHER_CELL: tuple[str, ...] = ("network", "os", "country", "campaign_uni", "adgroup")


def decide_cohorts(
    cohorts: DataFrame, spend: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG, by: Sequence[str] = ()
) -> DataFrame:
    """Conformed cohort rows, each once, with measures and the decisions over all spend they match.

    The bucket is 'Blacklist' if any match calls for a pause. ``spend_cpi`` is
    the highest cost per install among the matches and ``finite_cpi`` the
    highest finite one, both null without spend. Rows only match within equal
    values of the columns ``by``.
    """
    cell = [*by, *JOIN_KEYS, "country"]
    costs = (
        spend.select(*by, *JOIN_KEYS, F.col("country_code").alias("country"), "spend_cpi")
        .dropna(subset=cell)
        .groupBy(*cell)
        .agg(F.max("spend_cpi").alias("spend_cpi"), F.max(infinite_to_null("spend_cpi")).alias("finite_cpi"))
    )
    return add_decisions(add_measures(cohorts.join(costs, cell, "left"), cfg), cfg)


def installs_after_pause(decided: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Installs and revenue that publishers still brought after the rules called for their pause.

    ``decided`` are the rows of ``decide_cohorts``. One row per publisher cell
    with a paused row; the pause falls on the first day (install date plus
    age) that such a row describes. Rows are summed per cell and install date
    first, so the split at the pause handles one row per day.
    """
    age, size = F.col("days_after_install"), F.col("cohort_size")
    days = (
        decided.where(F.col("date").isNotNull())
        .groupBy(*PUBLISHER_CELL, "date")
        .agg(
            F.min(F.when(F.col("bucket") == PAUSED, F.date_add("date", age.cast("int")))).alias("_paused"),
            F.sum(F.when(age == 0, size).otherwise(0)).alias("_installs"),
            F.sum(F.when(age <= 7, F.col("revenue")).otherwise(0.0)).alias("_revenue"),
            F.max((age == 0) & (size > 0)).alias("_has_installs"),
        )
    )
    split = days.withColumn("paused_on", F.min("_paused").over(Window.partitionBy(*PUBLISHER_CELL)))
    after = F.col("date") > F.col("paused_on")
    return (
        split.where(F.col("paused_on").isNotNull())
        .groupBy(*PUBLISHER_CELL, "paused_on")
        .agg(
            F.sum(F.when(~after, F.col("_installs")).otherwise(0)).alias("installs_before"),
            F.sum(F.when(after, F.col("_installs")).otherwise(0)).alias("installs_after"),
            (F.lit(cfg.net_revenue_share) * F.sum(F.when(after, F.col("_revenue")).otherwise(0.0))).alias(
                "d7_net_revenue_after"
            ),
            F.max(F.when(F.col("_has_installs"), F.col("date"))).alias("last_install_date"),
        )
    )
