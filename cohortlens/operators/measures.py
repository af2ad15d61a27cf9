"""Per-row measures and keep-or-pause decisions on joined rows.

Measures: cohort size, retained users and paying users on the milestone days
(0, 3, 7), cumulative net revenue up to days 1, 3 and 7, and ARPU per row.
ARPU divides each row's net revenue by that row's milestone cohort size, so
it is finite only on the milestone row itself; elsewhere it is null (0/0) or
a signed infinity (revenue over a zero size). The report averages ARPU over
rows, which therefore averages the milestone day's own revenue per user.

Decisions run on those values with the infinities still in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, ReportConfig
from cohortlens.functions.columns import net_revenue_until, on_day, ratio

MEASURE_COLUMNS: tuple[str, ...] = (
    "cohort_day_0",
    "cohort_day_3",
    "cohort_day_7",
    "retained_users_0",
    "retained_users_3",
    "retained_users_7",
    "paying_user_size_0",
    "paying_user_size_3",
    "paying_user_size_7",
    "d1_net_revenue",
    "d3_net_revenue",
    "d7_net_revenue",
    "d1_arpu",
    "d3_arpu",
    "d7_arpu",
    "d180_arpu",
)

DECISION_COLUMNS: tuple[str, ...] = (
    "purchase",
    "above_75_bid",
    "above_125_bid",
    "status",
    "greylist",
    "bucket",
)


def add_measures(joined: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add milestone counts, net revenue and ARPU to every joined row."""
    age = F.col("days_after_install")
    cols = {}
    for n in cfg.milestone_days:
        cols[f"cohort_day_{n}"] = on_day(age, n, "cohort_size").cast("long")
    for n in cfg.milestone_days:
        cols[f"retained_users_{n}"] = on_day(age, n, "retained_users").cast("long")
    for n in cfg.milestone_days:
        cols[f"paying_user_size_{n}"] = on_day(age, n, "paying_user_size").cast("long")
    for horizon, _ in cfg.revenue_horizons:
        cols[f"d{horizon}_net_revenue"] = net_revenue_until(
            age, horizon, "revenue", cfg.net_revenue_share
        ).cast("double")
    out = joined.withColumns(cols)
    arpu = {
        f"d{horizon}_arpu": ratio(f"d{horizon}_net_revenue", f"cohort_day_{day}")
        for horizon, day in cfg.revenue_horizons
    }
    out = out.withColumns(arpu)
    return out.withColumn("d180_arpu", F.col("d7_arpu") / F.lit(float(cfg.d7_share_of_d180)))


def add_decisions(measured: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add purchase, bid flags, status, greylist and bucket to measured rows.

    A comparison with null is false, so it takes the ``otherwise`` branch.
    The bucket's first match wins: a paused row is 'Blacklist', a small
    cohort 'RON', a greylisted row 'Greylist'.
    """
    size = F.col("cohort_size")
    cpi = F.col("spend_cpi")
    d180 = F.col("d180_arpu")
    purchase = (
        F.when((size > cfg.purchase_min_size) & (F.col("d7_arpu") == 0), F.lit(0)).otherwise(F.lit(1))
    )
    above_75 = (
        F.when((size > cfg.bid_min_size) & (d180 < cpi * F.lit(cfg.low_bid_multiple)), F.lit(0))
        .otherwise(F.lit(1))
    )
    above_125 = (
        F.when((size > cfg.bid_min_size) & (d180 >= cpi * F.lit(cfg.high_bid_multiple)), F.lit(1))
        .otherwise(F.lit(0))
    )
    out = measured.withColumns(
        {"purchase": purchase, "above_75_bid": above_75, "above_125_bid": above_125}
    )
    out = out.withColumns(
        {
            "status": F.when((F.col("purchase") == 0) | (F.col("above_75_bid") == 0), F.lit("Pause"))
            .otherwise(F.lit("Live")),
            "greylist": F.when((F.col("purchase") == 1) | (F.col("above_125_bid") == 1), F.lit(1))
            .otherwise(F.lit(0)),
        }
    )
    bucket = (
        F.when(F.col("status") == "Pause", F.lit("Blacklist"))
        .when(size < cfg.ron_max_size, F.lit("RON"))
        .when(F.col("greylist") == 1, F.lit("Greylist"))
        .otherwise(F.lit("RON"))
    )
    return out.withColumn("bucket", bucket)
