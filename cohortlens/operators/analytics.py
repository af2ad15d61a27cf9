"""Analyses built on the report stages.

Each function takes the stage it reads (conformed cohorts, measured rows,
decided rows, the campaign or publisher report) and returns an aggregated
DataFrame. All are hash aggregations with map-side partial combine, so a hot
network or campaign collapses before the shuffle; windows only run over
already aggregated rows (a few per date and network).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import ANDROID, DEFAULT_CONFIG, IOS, ReportConfig
from cohortlens.functions.columns import count_if, is_finite, ratio, week_start
from cohortlens.operators.joins import JOIN_KEYS, spend_per_cell

SHARE = DEFAULT_CONFIG.net_revenue_share


def _share(num: str, den: str):
    """num / den, null when den is 0 or null."""
    return F.when(F.col(den) != 0, F.col(num) / F.col(den))


# --- on the campaign report -------------------------------------------------


def install_count_reconciliation(report: DataFrame) -> DataFrame:
    """Spend-side installs against day-0 cohort sizes per date and network."""
    agg = report.groupBy("date", "network").agg(
        F.sum("installs").alias("spend_installs"),
        F.sum("cohort_day_0").alias("tracker_installs"),
        F.sum("cost").alias("cost"),
    )
    return agg.withColumn(
        "gap", ratio(F.col("tracker_installs") - F.col("spend_installs"), F.col("spend_installs"))
    )


def _cost_installs_revenue(report: DataFrame, keys: list[str]) -> DataFrame:
    return report.groupBy(*keys).agg(
        F.sum("cost").alias("cost"),
        F.sum("cohort_day_0").alias("installs"),
        F.sum("d7_net_revenue").alias("d7_net_revenue"),
    )


def roas_by_campaign(report: DataFrame) -> DataFrame:
    """Day-7 return on ad spend and CPI per (network, os, campaign) over the period."""
    agg = _cost_installs_revenue(report, ["network", "os", "campaign_uni"])
    return agg.withColumns(
        {"d7_roas": ratio("d7_net_revenue", "cost"), "cpi": ratio("cost", "installs")}
    )


def country_performance(report: DataFrame) -> DataFrame:
    """Spend, installs, day-7 revenue, return and CPI per country across networks."""
    agg = _cost_installs_revenue(report, ["country"])
    return agg.withColumns(
        {"d7_roas": ratio("d7_net_revenue", "cost"), "cpi": ratio("cost", "installs")}
    )


def network_daily_summary(report: DataFrame) -> DataFrame:
    """Per install date and network: campaigns, spend, installs, day-7 revenue, CPI."""
    agg = report.groupBy("date", "network").agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.sum("cost").alias("cost"),
        F.sum("cohort_day_0").alias("installs"),
        F.sum("d7_net_revenue").alias("d7_net_revenue"),
    )
    return agg.withColumn("cpi", ratio("cost", "installs")).select(
        "date", "network", "campaigns", "cost", "installs", "d7_net_revenue", "cpi"
    )


def rolling_7day_cpi(daily: DataFrame) -> DataFrame:
    """Seven calendar-day rolling spend, installs, revenue and CPI per network.

    Runs over the daily summary (one row per date and network), so each
    window partition holds at most one row per day.
    """
    w = Window.partitionBy("network").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    out = daily.select(
        "date",
        "network",
        F.count(F.lit(1)).over(w).alias("days"),
        F.sum("cost").over(w).alias("cost_7d"),
        F.sum("installs").over(w).alias("installs_7d"),
        F.sum("d7_net_revenue").over(w).alias("d7_net_revenue_7d"),
    )
    return out.withColumn("cpi_7d", ratio("cost_7d", "installs_7d"))


def projected_ltv_by_campaign(report: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pooled day-7 ARPU projected to day 180 against CPI per (network, os, campaign)."""
    agg = report.groupBy("network", "os", "campaign_uni").agg(
        F.sum("cost").alias("cost"),
        F.sum("cohort_day_0").alias("installs"),
        F.sum("cohort_day_7").alias("d7_installs"),
        F.sum("d7_net_revenue").alias("d7_net_revenue"),
    )
    out = agg.withColumn("d7_arpu", ratio("d7_net_revenue", "d7_installs"))
    out = out.withColumns(
        {
            "d180_arpu": F.col("d7_arpu") / F.lit(float(cfg.d7_share_of_d180)),
            "cpi": ratio("cost", "installs"),
        }
    )
    margin = F.when(is_finite("d180_arpu") & is_finite("cpi"), F.col("d180_arpu") - F.col("cpi"))
    return out.withColumn("margin", margin)


def network_week_over_week(report: DataFrame) -> DataFrame:
    """Weekly spend, installs and day-7 revenue per network against the week before."""
    weekly = report.groupBy(week_start("date").alias("week_start"), "network").agg(
        F.sum("cost").alias("cost"),
        F.sum("cohort_day_0").alias("installs"),
        F.sum("d7_net_revenue").alias("d7_net_revenue"),
    )
    prev = weekly.select(
        F.date_add("week_start", 7).alias("_next_week"),
        F.col("network").alias("_prev_network"),
        F.col("cost").alias("prev_cost"),
        F.col("installs").alias("prev_installs"),
        F.col("d7_net_revenue").alias("prev_d7_net_revenue"),
        F.lit(True).alias("_has_prev"),
    )
    joined = weekly.join(
        prev,
        (weekly["week_start"] == prev["_next_week"]) & weekly["network"].eqNullSafe(prev["_prev_network"]),
        "left",
    )
    has_prev = F.col("_has_prev").isNotNull()
    return joined.select(
        "week_start",
        "network",
        "cost",
        "installs",
        "d7_net_revenue",
        "prev_cost",
        "prev_installs",
        "prev_d7_net_revenue",
        F.when(has_prev, ratio(F.col("cost") - F.col("prev_cost"), F.col("prev_cost"))).alias("cost_change"),
        F.when(
            has_prev, ratio(F.col("installs") - F.col("prev_installs"), F.col("prev_installs"))
        ).alias("installs_change"),
    )


def platform_comparison(report: DataFrame) -> DataFrame:
    """iOS against Android per network and country, side by side."""
    rows = report.where(F.col("os").isin(IOS, ANDROID))
    aggs = []
    for label, os in (("ios", IOS), ("android", ANDROID)):
        on = F.col("os") == os
        aggs += [
            F.coalesce(F.sum(F.when(on, F.col("cohort_day_0"))), F.lit(0).cast("long")).alias(f"{label}_installs"),
            F.sum(F.when(on, F.col("cost"))).alias(f"{label}_cost"),
            F.coalesce(F.sum(F.when(on, F.col("d7_net_revenue"))), F.lit(0.0)).alias(f"{label}_d7_net_revenue"),
        ]
    agg = rows.groupBy("network", "country").agg(*aggs)
    return agg.select(
        "network",
        "country",
        "ios_installs",
        "ios_cost",
        "ios_d7_net_revenue",
        ratio("ios_cost", "ios_installs").alias("ios_cpi"),
        "android_installs",
        "android_cost",
        "android_d7_net_revenue",
        ratio("android_cost", "android_installs").alias("android_cpi"),
    )


def top_publishers_by_revenue(publisher: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` publishers by day-7 net revenue in each network.

    Spark applies the rank limit inside each task before the window shuffle,
    so a network with many publishers sends only its local leaders.
    """
    per_pub = publisher.groupBy("network", "adgroup").agg(
        F.sum("d7_net_revenue").alias("d7_net_revenue"),
        F.sum("cohort_day_0").alias("installs"),
    )
    w = Window.partitionBy("network").orderBy(
        F.col("d7_net_revenue").desc_nulls_last(), F.col("adgroup").asc_nulls_first()
    )
    ranked = per_pub.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select(
        "network", F.col("rank").cast("int").alias("rank"), "adgroup", "d7_net_revenue", "installs"
    )


# --- on measured and decided rows --------------------------------------------


MATCH_CELL = [*JOIN_KEYS, "country"]


def infinite_arpu_rows(measured_cohorts: DataFrame, spend: DataFrame) -> DataFrame:
    """Matched rows per network whose ARPU is infinite (revenue on a day with no cohort size).

    Only ``rows`` counts spend that met no cohort, which has no ARPU. Cohort
    rows are counted per cell before they meet spend.
    """
    def inf(c: str) -> Column:
        return F.abs(F.col(c)) == F.lit(float("inf"))

    counts = {
        "rows": F.count(F.lit(1)),
        "inf_d1": count_if(inf("d1_arpu")),
        "inf_d3": count_if(inf("d3_arpu")),
        "inf_d7": count_if(inf("d7_arpu")),
        "neg_inf_d7": count_if(F.col("d7_arpu") == F.lit(float("-inf"))),
    }
    cells = measured_cohorts.groupBy(*MATCH_CELL).agg(*[c.alias(n) for n, c in counts.items()])
    costs = spend_per_cell(spend)
    repeats = F.coalesce("spend_rows", F.lit(1))
    cohort_side = cells.join(costs, MATCH_CELL, "left").select("network", *[(F.col(n) * repeats).alias(n) for n in counts])
    keyed = spend.select(*JOIN_KEYS, F.col("country_code").alias("country"))
    spend_only = keyed.join(cells.dropna(subset=MATCH_CELL), MATCH_CELL, "left_anti").groupBy("network").agg(F.count(F.lit(1)).alias("rows"))
    both = cohort_side.unionByName(spend_only, allowMissingColumns=True)
    return both.groupBy("network").agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in counts])


def unmatched_cohort_cells(measured_cohorts: DataFrame, spend: DataFrame) -> DataFrame:
    """Paid cohort rows that found no spend row, per network; counted per cell before the match."""
    cells = measured_cohorts.groupBy(*MATCH_CELL).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("cohort_day_0").alias("cohort_day_0"),
        F.sum("d7_net_revenue").alias("d7_net_revenue"),
    )
    return cells.join(spend_per_cell(spend), MATCH_CELL, "left_anti").groupBy("network").agg(
        *[F.sum(c).alias(c) for c in ("rows", "cohort_day_0", "d7_net_revenue")]
    )


def unmatched_spend(matched: DataFrame) -> DataFrame:
    """Spend rows that matched no cohort row, by source and the reason they did not."""
    rows = matched.where(~F.col("has_cohort"))
    reason = (
        F.when(F.col("network").isNull(), F.lit("unmapped_source"))
        .when(F.col("country_code").isNull(), F.lit("unmapped_country"))
        .when(F.col("date").isNull(), F.lit("bad_date"))
        .otherwise(F.lit("no_cohort"))
    )
    return rows.groupBy("source", reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("cost").alias("cost"), F.sum("installs").alias("installs")
    )


def spend_without_installs(spend: DataFrame) -> DataFrame:
    """Spend that bought no installs, and its share of cost, per network and OS.

    A spend row counts when its cost is positive and its installs are zero
    or missing: it has no cost per install of its own, yet its cost lands in
    the report's CPI. ``spend`` is the conformed spend, so unknown sources
    appear under a null network.
    """
    cost = F.col("cost")
    bought_nothing = (cost > 0) & (F.coalesce(F.col("installs"), F.lit(0)) == 0)
    agg = spend.groupBy("network", "os").agg(
        F.count(F.lit(1)).alias("spend_rows"),
        count_if(bought_nothing).alias("rows_without_installs"),
        F.coalesce(F.sum(F.when(bought_nothing, cost)), F.lit(0.0)).alias("cost_without_installs"),
        F.sum(cost).alias("cost"),
    )
    return agg.withColumn(
        "share_of_cost", F.when(F.col("cost") > 0, F.col("cost_without_installs") / F.col("cost"))
    )


def bucket_summary(decided: DataFrame) -> DataFrame:
    """Joined rows per network and decision bucket."""
    return decided.groupBy("network", "bucket").agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(F.col("status") == "Pause").alias("paused_rows"),
        count_if(F.col("cohort_size") > 100).alias("size_over_100"),
    )


CELL_KEYS = ["network", "os", "country", "campaign_uni", "adgroup"]


def publisher_pause_list(decided: DataFrame) -> DataFrame:
    """Publisher cells with at least one blacklisted row."""
    agg = decided.groupBy(*CELL_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(F.col("bucket") == "Blacklist").alias("blacklist_rows"),
        count_if(F.col("purchase") == 0).alias("no_purchase_rows"),
        count_if(F.col("above_75_bid") == 0).alias("below_bid_rows"),
        F.max("cohort_size").alias("max_cohort_size"),
    )
    return agg.where(F.col("blacklist_rows") > 0)


def bid_headroom_list(decided: DataFrame) -> DataFrame:
    """Publisher cells with rows whose projected ARPU clears 125% of CPI."""
    headroom = F.col("above_125_bid") == 1
    agg = decided.groupBy(*CELL_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(headroom).alias("headroom_rows"),
        F.max(F.when(headroom, F.col("cohort_size"))).alias("max_cohort_size"),
    )
    return agg.where(F.col("headroom_rows") > 0).select(
        *CELL_KEYS, "rows", "headroom_rows", "max_cohort_size"
    )


def pause_changes_by_week(decided: DataFrame) -> DataFrame:
    """Publisher cells paused, newly paused and resumed per install week and network."""
    rows = decided.where(F.col("date").isNotNull())
    for k in CELL_KEYS:
        rows = rows.where(F.col(k).isNotNull())
    cells = rows.groupBy(week_start("date").alias("week_start"), *CELL_KEYS).agg(
        F.max(F.when(F.col("bucket") == "Blacklist", F.lit(1)).otherwise(F.lit(0))).alias("paused")
    )
    prev = cells.select(
        F.date_add("week_start", 7).alias("week_start"),
        *CELL_KEYS,
        F.col("paused").alias("prev_paused"),
    )
    both = cells.join(prev, ["week_start", *CELL_KEYS], "left")
    return both.groupBy("week_start", "network").agg(
        F.count(F.lit(1)).alias("active_cells"),
        count_if(F.col("paused") == 1).alias("paused_cells"),
        count_if((F.col("paused") == 1) & (F.col("prev_paused") == 0)).alias("newly_paused"),
        count_if((F.col("paused") == 0) & (F.col("prev_paused") == 1)).alias("resumed"),
    )


def payback_day(cohorts: DataFrame, spend: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """First cohort age at which a campaign cell's cumulative net revenue covers its cost.

    ``cohorts`` are conformed cohort rows. They are summed per cell and age
    before they meet spend, so the join and the running sum handle at most
    one row per age of a cell. As in the matched rows, revenue counts once
    per spend row of the cell.
    """
    keys = ["date", "network", "os", "country", "campaign_uni"]
    sums = cohorts.dropna(subset=keys).groupBy(*keys, "days_after_install").agg(
        F.sum(F.coalesce(F.col("revenue"), F.lit(0.0))).alias("_rev")
    )
    per_age = sums.join(spend_per_cell(spend), keys, "left").select(
        *keys,
        "days_after_install",
        (F.col("_rev") * F.coalesce("spend_rows", F.lit(1))).alias("_rev"),
        F.col("cost").alias("_cost"),
    )
    w_cell = Window.partitionBy(*keys)
    w_run = w_cell.orderBy("days_after_install").rowsBetween(Window.unboundedPreceding, 0)
    staged = per_age.select(
        *keys,
        "days_after_install",
        (F.lit(cfg.net_revenue_share) * F.sum("_rev").over(w_run)).alias("_net"),
        F.max("_cost").over(w_cell).alias("cost"),
    )
    covered = F.col("cost").isNotNull() & (F.col("_net") >= F.col("cost"))
    return staged.groupBy(*keys).agg(
        F.max("cost").alias("cost"),
        F.max("days_after_install").alias("max_age"),
        F.max_by("_net", "days_after_install").alias("net_revenue_max_age"),
        F.min(F.when(covered, F.col("days_after_install"))).alias("payback_day"),
    )


# --- on conformed cohort rows -------------------------------------------------


def weekly_age_curve(cohorts: DataFrame) -> DataFrame:
    agg = cohorts.groupBy("network", "weeks_after_install").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("retained_users").alias("retained_users"),
        F.sum("cohort_size").alias("cohort_size"),
    )
    return agg.withColumn("retention", _share("retained_users", "cohort_size"))


def retention_curve(cohorts: DataFrame) -> DataFrame:
    agg = cohorts.groupBy("network", "os", "days_after_install").agg(
        F.count(F.lit(1)).alias("cohorts"),
        F.sum("retained_users").alias("retained_users"),
        F.sum("cohort_size").alias("cohort_size"),
    )
    return agg.withColumn("retention", _share("retained_users", "cohort_size"))


def cumulative_arpu_curve(cohorts: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    agg = cohorts.groupBy("network", "days_after_install").agg(
        F.sum("cohort_size").alias("cohort_size"),
        (F.lit(cfg.net_revenue_share) * F.sum("revenue_total")).alias("net_revenue_total"),
    )
    return agg.withColumn("cumulative_arpu", _share("net_revenue_total", "cohort_size"))


def payer_conversion_d7(cohorts: DataFrame) -> DataFrame:
    agg = cohorts.where(F.col("days_after_install") == 7).groupBy("network", "country").agg(
        F.sum("paying_user_size").alias("payers"), F.sum("cohort_size").alias("cohort_size")
    )
    return agg.withColumn("conversion", _share("payers", "cohort_size"))


def engagement_by_age(cohorts: DataFrame) -> DataFrame:
    agg = cohorts.groupBy("network", "os", "days_after_install").agg(
        F.sum("retained_users").alias("retained_users"),
        F.sum("sessions").alias("sessions"),
        F.sum("time_spent").alias("time_spent"),
    )
    return agg.withColumns(
        {
            "sessions_per_user": _share("sessions", "retained_users"),
            "seconds_per_session": _share("time_spent", "sessions"),
        }
    )


def tracker_report(cohorts: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    age = F.col("days_after_install")
    return cohorts.groupBy("os", "tracker").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(age == 0, F.col("cohort_size")).otherwise(F.lit(0))).cast("long").alias("installs"),
        (
            F.lit(cfg.net_revenue_share)
            * F.sum(F.when(age <= 7, F.col("revenue")).otherwise(F.lit(0.0)))
        ).alias("d7_net_revenue"),
    )


def size_band(size) -> Column:
    """Cohort size bands of the pause and bid rules."""
    s = F.col(size) if isinstance(size, str) else size
    return (
        F.when(s == 0, F.lit("0"))
        .when((s >= 1) & (s <= 49), F.lit("1-49"))
        .when(s == 50, F.lit("50"))
        .when((s >= 51) & (s <= 100), F.lit("51-100"))
        .when(s >= 101, F.lit("101+"))
    )


def cohort_size_histogram(cohorts: DataFrame) -> DataFrame:
    day0 = cohorts.where(F.col("days_after_install") == 0)
    return day0.groupBy("network", size_band("cohort_size").alias("size_band")).agg(
        F.count(F.lit(1)).alias("cohorts"),
        F.sum("cohort_size").alias("installs"),
        F.sum("revenue").alias("revenue"),
    )


def retention_matrix(cohorts: DataFrame, days: tuple[int, ...] = (1, 3, 7, 14, 30)) -> DataFrame:
    """Retention on days 1, 3, 7, 14 and 30 per install week and network."""
    rows = cohorts.where(F.col("date").isNotNull())
    age = F.col("days_after_install")
    aggs = [F.sum(F.when(age == 0, F.col("cohort_size")).otherwise(F.lit(0))).cast("long").alias("installs")]
    for n in days:
        aggs.append(F.sum(F.when(age == n, F.col("retained_users"))).alias(f"_ret_{n}"))
        aggs.append(F.sum(F.when(age == n, F.col("cohort_size"))).alias(f"_size_{n}"))
    agg = rows.groupBy(week_start("date").alias("week_start"), "network").agg(*aggs)
    return agg.select(
        "week_start",
        "network",
        "installs",
        *[_share(f"_ret_{n}", f"_size_{n}").alias(f"ret_d{n}") for n in days],
    )
