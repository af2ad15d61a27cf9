"""The campaign and publisher reports and the views derived from them.

Both reports aggregate the measured rows after infinities are cleared:
spend values by ``max`` (the join repeats a spend row on each matching cohort
row, so a sum would multiply it), supplied ratios and ARPU by an unweighted
mean, and cohort counts and net revenue by ``sum``. Rows with a null key are
dropped, which removes spend that matched no cohort row.

Aggregation is split into a partial step that keeps sums and counts for the
means, and a finishing step. A finer report (by publisher) can therefore be
rolled up into a coarser one (by campaign) without a second pass over the
rows.

Every report measure comes from one side of a matched row, so the reports
never need the matched rows themselves (``matched_partial``): each side is
aggregated by its keys first, with map-side partial aggregation, and the two
per-key partials are joined. A campaign cell holding a third of all cohort
rows then costs one row per map task instead of one task holding the cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, ReportConfig
from cohortlens.functions.columns import infinite_to_null, ratio

CAMPAIGN_KEYS: tuple[str, ...] = ("date", "network", "os", "country", "campaign_uni")
PUBLISHER_KEYS: tuple[str, ...] = CAMPAIGN_KEYS + ("adgroup",)
CREATIVE_KEYS: tuple[str, ...] = CAMPAIGN_KEYS + ("creative",)

# Report measures in published order, with how each is aggregated.
REPORT_MEASURES: tuple[tuple[str, str], ...] = (
    ("cost", "max"),
    ("impressions", "max"),
    ("clicks", "max"),
    ("installs", "max"),
    ("ecpi", "mean"),
    ("d1_arpu", "mean"),
    ("d3_arpu", "mean"),
    ("d7_arpu", "mean"),
    ("d180_arpu", "mean"),
    ("retained_users_0", "sum"),
    ("retained_users_3", "sum"),
    ("retained_users_7", "sum"),
    ("cohort_day_0", "sum"),
    ("cohort_day_3", "sum"),
    ("cohort_day_7", "sum"),
    ("d1_net_revenue", "sum"),
    ("d3_net_revenue", "sum"),
    ("d7_net_revenue", "sum"),
    ("paying_user_size_0", "sum"),
    ("paying_user_size_3", "sum"),
    ("paying_user_size_7", "sum"),
    ("revenue_total", "max"),
    ("days_after_install", "max"),
    ("ctr", "mean"),
    ("cvr", "mean"),
    ("lifetime_value", "mean"),
    ("cohort_size", "max"),
)

CAMPAIGN_REPORT_COLUMNS: tuple[str, ...] = (
    CAMPAIGN_KEYS + tuple(m for m, _ in REPORT_MEASURES) + ("average_cpi", "average_ecpi_check")
)
PUBLISHER_REPORT_COLUMNS: tuple[str, ...] = (
    PUBLISHER_KEYS + tuple(m for m, _ in REPORT_MEASURES) + ("average_cpi",)
)

# Measures of the campaign summary, summed across dates.
SUMMARY_MEASURES: tuple[str, ...] = (
    "cost",
    "impressions",
    "clicks",
    "installs",
    "revenue_total",
    "retained_users_0",
    "retained_users_3",
    "retained_users_7",
    "d1_net_revenue",
    "d3_net_revenue",
    "d7_net_revenue",
    "paying_user_size_0",
    "paying_user_size_3",
    "paying_user_size_7",
)
SUMMARY_KEYS: tuple[str, ...] = ("os", "network", "campaign_uni", "country")


def report_rows(
    measured: DataFrame,
    keys: Sequence[str] = CAMPAIGN_KEYS,
    measures: Sequence[tuple[str, str]] = REPORT_MEASURES,
) -> DataFrame:
    """Measured rows with infinite doubles turned into null and null keys dropped."""
    types = dict(measured.dtypes)
    cols: list[Column] = [F.col(k) for k in keys]
    for name, _ in measures:
        c = F.col(name)
        cols.append(infinite_to_null(c).alias(name) if types[name] == "double" else c)
    keep = F.lit(True)
    for k in keys:
        keep = keep & F.col(k).isNotNull()
    return measured.where(keep).select(*cols)


def partial_report(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[tuple[str, str]] = REPORT_MEASURES
) -> DataFrame:
    """Group rows by ``keys``: max and sum measures, plus sum and count for means."""
    aggs: list[Column] = []
    for name, how in measures:
        if how == "max":
            aggs.append(F.max(name).alias(name))
        elif how == "sum":
            aggs.append(F.sum(name).alias(name))
        else:
            aggs.append(F.sum(name).alias(f"_sum_{name}"))
            aggs.append(F.count(name).alias(f"_n_{name}"))
    return rows.groupBy(*keys).agg(*aggs)


# Report measures taken from the spend side of a matched row; all others come
# from the cohort side.
SPEND_MEASURES: frozenset[str] = frozenset(
    {"cost", "impressions", "clicks", "installs", "ecpi", "ctr", "cvr"}
)


def _side_partial(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[tuple[str, str]], rows_name: str
) -> DataFrame:
    """``partial_report`` plus the number of rows per key in ``rows_name``."""
    aggs: list[Column] = [F.count(F.lit(1)).alias(rows_name)]
    for name, how in measures:
        if how == "max":
            aggs.append(F.max(name).alias(name))
        elif how == "sum":
            aggs.append(F.sum(name).alias(name))
        else:
            aggs.append(F.sum(name).alias(f"_sum_{name}"))
            aggs.append(F.count(name).alias(f"_n_{name}"))
    return rows.groupBy(*keys).agg(*aggs)


def matched_partial(
    cohorts: DataFrame,
    spend: DataFrame,
    keys: Sequence[str] = CAMPAIGN_KEYS,
    measures: Sequence[tuple[str, str]] = REPORT_MEASURES,
    by: Sequence[str] = (),
) -> DataFrame:
    """The partial report of the matched rows, computed without matching rows.

    ``cohorts`` are measured cohort rows (``add_measures`` of the conformed
    cohorts) and ``spend`` conformed spend rows; ``keys`` must contain the
    campaign keys. Equal to ``partial_report(report_rows(matched, keys),
    keys)`` over the full outer match: a cohort cell of k rows meeting m
    spend rows gives k * m matched rows, so cohort sums and counts are
    scaled by m (by 1 without spend) and spend sums and counts by k, while
    maxima are unchanged. Spend that meets no cohort row never reaches a
    report, and spend rows with a null key never match, so both are left out
    before aggregating. ``by`` names columns of both sides, such as the run a
    row belongs to, that set reports apart: they become the first keys.
    """
    keys, shared = (*by, *keys), (*by, *CAMPAIGN_KEYS)
    cohort_measures = [(n, h) for n, h in measures if n not in SPEND_MEASURES]
    spend_measures = [(n, h) for n, h in measures if n in SPEND_MEASURES]
    cohort_part = _side_partial(report_rows(cohorts, keys, cohort_measures), keys, cohort_measures, "_k")
    spend_rows = spend.select(
        *[F.col("country_code" if k == "country" else k).alias(k) for k in shared],
        *[F.col(n) for n, _ in spend_measures],
    )
    spend_part = _side_partial(report_rows(spend_rows, shared, spend_measures), shared, spend_measures, "_m")
    joined = cohort_part.join(spend_part, list(shared), "left")
    k = F.col("_k")
    m = F.coalesce(F.col("_m"), F.lit(1).cast("long"))
    cols: list[Column] = [F.col(c) for c in keys]
    for name, how in measures:
        times = k if name in SPEND_MEASURES else m
        if how == "max":
            cols.append(F.col(name))
        elif how == "sum":
            cols.append((F.col(name) * times).alias(name))
        else:
            cols.append((F.col(f"_sum_{name}") * times).alias(f"_sum_{name}"))
            cols.append((F.col(f"_n_{name}") * times).alias(f"_n_{name}"))
    return joined.select(*cols)


def rollup_partial(
    partial: DataFrame, keys: Sequence[str], measures: Sequence[tuple[str, str]] = REPORT_MEASURES
) -> DataFrame:
    """Combine partial aggregates to a coarser grain."""
    aggs: list[Column] = []
    for name, how in measures:
        if how == "max":
            aggs.append(F.max(name).alias(name))
        elif how == "sum":
            aggs.append(F.sum(name).alias(name))
        else:
            aggs.append(F.sum(f"_sum_{name}").alias(f"_sum_{name}"))
            aggs.append(F.sum(f"_n_{name}").alias(f"_n_{name}"))
    return partial.groupBy(*keys).agg(*aggs)


def finish_report(
    partial: DataFrame, keys: Sequence[str], measures: Sequence[tuple[str, str]] = REPORT_MEASURES
) -> DataFrame:
    """Turn partial aggregates into report measures (mean = sum / count, null if none)."""
    cols: list[Column] = [F.col(k) for k in keys]
    for name, how in measures:
        if how == "mean":
            n = F.col(f"_n_{name}")
            cols.append(F.when(n > 0, F.col(f"_sum_{name}") / n).alias(name))
        else:
            cols.append(F.col(name))
    return partial.select(*cols)


def with_campaign_ratios(report: DataFrame) -> DataFrame:
    """average_cpi = cost / day-0 cohort, average_ecpi_check = cost / installs."""
    return report.withColumns(
        {
            "average_cpi": ratio("cost", "cohort_day_0"),
            "average_ecpi_check": ratio("cost", "installs"),
        }
    )


def campaign_report_from_partial(partial: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    report = finish_report(partial, (*by, *CAMPAIGN_KEYS))
    return with_campaign_ratios(report).select(*by, *CAMPAIGN_REPORT_COLUMNS)


def publisher_report_from_partial(partial: DataFrame) -> DataFrame:
    report = finish_report(partial, PUBLISHER_KEYS)
    return report.withColumn("average_cpi", ratio("cost", "cohort_day_0")).select(
        *PUBLISHER_REPORT_COLUMNS
    )


def campaign_report(cohorts: DataFrame, spend: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per (date, network, os, country, campaign_uni) with the 27 measures and two CPIs.

    ``cohorts`` are measured cohort rows, ``spend`` conformed spend rows. With
    ``by``, columns of both sides, there is one report per value of them.
    """
    return campaign_report_from_partial(matched_partial(cohorts, spend, CAMPAIGN_KEYS, by=by), by)


def publisher_report(cohorts: DataFrame, spend: DataFrame) -> DataFrame:
    """The campaign report's measures split by adgroup (publisher).

    Adgroup is not a join key, so each publisher carries its campaign cell's
    whole cost and its CPI is overstated; that is how the report reads.
    """
    return publisher_report_from_partial(matched_partial(cohorts, spend, PUBLISHER_KEYS))


def campaign_report_of_matched(measured: DataFrame) -> DataFrame:
    """The campaign report aggregated straight from measured matched rows.

    Gives the same rows as ``campaign_report`` but shuffles every matched
    row; kept for callers that already hold the matched rows.
    """
    rows = report_rows(measured, CAMPAIGN_KEYS)
    return campaign_report_from_partial(partial_report(rows, CAMPAIGN_KEYS))


def publisher_report_of_matched(measured: DataFrame) -> DataFrame:
    """The publisher report aggregated straight from measured matched rows."""
    rows = report_rows(measured, PUBLISHER_KEYS)
    return publisher_report_from_partial(partial_report(rows, PUBLISHER_KEYS))


def split_campaign_cost(publisher: DataFrame) -> DataFrame:
    """Publisher report rows with ``split_cost``, their share of the campaign cell's cost.

    The report repeats a cell's whole cost on each of its publishers; here it
    is dealt out in proportion to their day-0 installs, or equally where the
    cell has none, so that nothing is lost or counted twice.
    """
    cell = Window.partitionBy(*CAMPAIGN_KEYS)
    installs, all_installs = F.col("cohort_day_0"), F.sum("cohort_day_0").over(cell)
    share = F.when(all_installs > 0, installs / all_installs).otherwise(F.lit(1.0) / F.count(F.lit(1)).over(cell))
    return publisher.withColumn("split_cost", F.col("cost") * share)


def publisher_return(publisher: DataFrame) -> DataFrame:
    """True cost, cost per install and day-7 return of each publisher per network and OS.

    ``publisher`` is the publisher report. Installs and revenue of cells
    without spend count towards the publisher but not towards its ratios.
    """
    rows = split_campaign_cost(publisher)
    costed = F.col("cost").isNotNull()
    sums = rows.groupBy("network", "os", "adgroup").agg(
        F.sum("cohort_day_0").alias("installs"),
        F.sum("d7_net_revenue").alias("d7_net_revenue"),
        F.sum("split_cost").alias("cost"),
        F.sum(F.when(costed, F.col("cohort_day_0"))).alias("costed_installs"),
        F.sum(F.when(costed, F.col("d7_net_revenue"))).alias("costed_d7_net_revenue"),
    )
    return sums.withColumns(
        {"cpi": ratio("cost", "costed_installs"), "d7_roas": ratio("costed_d7_net_revenue", "cost")}
    )


CREATIVE_MEASURES: tuple[tuple[str, str], ...] = (
    ("cost", "max"),
    ("cohort_day_0", "sum"),
    ("cohort_day_7", "sum"),
    ("d7_net_revenue", "sum"),
    ("d7_arpu", "mean"),
)


def creative_report(cohorts: DataFrame, spend: DataFrame) -> DataFrame:
    """The publisher report cut by creative instead of adgroup."""
    partial = matched_partial(cohorts, spend, CREATIVE_KEYS, CREATIVE_MEASURES)
    report = finish_report(partial, CREATIVE_KEYS, CREATIVE_MEASURES)
    return report.withColumn("average_cpi", ratio("cost", "cohort_day_0"))


def campaign_summary(report: DataFrame) -> DataFrame:
    """Campaign report summed over all dates per OS, network, campaign and country.

    A campaign without spend sums to 0 rather than null.
    """
    types = dict(report.dtypes)
    aggs = [
        F.coalesce(F.sum(m), F.lit(0).cast(types[m])).alias(m) for m in SUMMARY_MEASURES
    ]
    return report.groupBy(*SUMMARY_KEYS).agg(*aggs)


def network_slice(report: DataFrame, network: str) -> DataFrame:
    """One network's rows of a report, unchanged."""
    return report.where(F.col("network") == network)


def union_network_slices(report: DataFrame, networks: Sequence[str]) -> DataFrame:
    """Rows of the listed networks together, null measures filled with 0.

    The slices are disjoint, so their UNION ALL is one filter. Infinite
    ratios stay infinite.
    """
    return report.where(F.col("network").isin(list(networks))).fillna(0)


def all_video_channels(report: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return union_network_slices(report, cfg.all_video_channels)


def date_range(cohorts: DataFrame) -> DataFrame:
    """One row: first and last install date of the cohort rows (nulls skipped)."""
    return cohorts.agg(F.min("date").alias("date_start"), F.max("date").alias("date_end"))


def order_report(report: DataFrame, keys: Sequence[str] = CAMPAIGN_KEYS) -> DataFrame:
    """A report in its published order: ascending by its keys."""
    return report.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def number_in_order(df: DataFrame, keys: Sequence[str], name: str = "position") -> DataFrame:
    """Number rows 1, 2, ... in ascending key order without a single-task window.

    The rows are range-partitioned and sorted, then each row's number is the
    count of rows in earlier partitions plus its place in its own partition.
    The sorted rows are checkpointed so both passes see the same partitions.
    """
    order = [F.col(k).asc_nulls_first() for k in keys]
    ranked = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint()
    )
    sizes = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    in_part = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    numbered = ranked.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + in_part + F.lit(1)).cast("long")
    )
    return numbered.drop("_part", "_id", "_offset")
