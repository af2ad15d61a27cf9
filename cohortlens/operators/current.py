"""Current tables: the latest export of every cohort cell and spend key.

Exports restate rows: a later export of the same cohort cell or spend key
carries corrected values. ``merge_latest`` merges a batch into a current
table by keeping, per key, the row with the latest ``exported_at``. It is
order-independent and idempotent: merging batches in any order, or one batch
twice, gives the same table. Null key values count as equal.

Also here: analyses that read the current or validated tables (late rows,
restatements, refunds, consistency rules, tracker history, spend anomalies).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, ReportConfig
from cohortlens.functions.columns import count_if, seconds_between_due_and_export, source_to_network, week_start

COHORT_CELL_KEY: tuple[str, ...] = ("os", "tracker", "date", "country", "days_after_install")
SPEND_KEY: tuple[str, ...] = ("date", "source", "os", "country", "campaign")
COHORT_CURRENT_COLUMNS: tuple[str, ...] = COHORT_CELL_KEY + (
    "network",
    "campaign",
    "adgroup",
    "creative",
    "cohort_size",
    "paying_users",
    "sessions",
    "revenue",
    "revenue_total",
    "time_spent",
    "lifetime_value",
    "retained_users",
    "paying_user_size",
    "exported_at",
)
SPEND_CURRENT_COLUMNS: tuple[str, ...] = SPEND_KEY + (
    "cost",
    "impressions",
    "clicks",
    "installs",
    "ecpi",
    "ctr",
    "cvr",
    "exported_at",
)


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: str = "exported_at") -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    A grouped ``max_by`` aggregates map-side before the shuffle, so repeated
    exports of a key collapse locally. Rows sharing key and ``order`` are
    copies, so which one wins does not matter.
    """
    values = [c for c in rows.columns if c not in keys]
    picked = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(order)).alias("_v"))
    return picked.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]).select(*rows.columns)


def latest_of_dealt(rows: DataFrame, keys: Sequence[str], order: str = "exported_at") -> DataFrame:
    """``latest_per_key`` for rows that are already dealt to tasks by some of the keys.

    They are sorted once, by the keys in their order, and stay sorted.
    """
    newer = F.lead(F.lit(1)).over(Window.partitionBy(*keys).orderBy(F.col(order).asc_nulls_first()))
    latest = rows.withColumn("_newer", newer).where(F.col("_newer").isNull())
    known = F.col(order).isNotNull()
    return latest.select(*[c if c in keys else F.when(known, F.col(c)).alias(c) for c in rows.columns])


def merge_latest(
    current: DataFrame | None, batch: DataFrame, keys: Sequence[str], order: str = "exported_at"
) -> DataFrame:
    """Merge a batch of export rows into a current table; newer exports win per key."""
    combined = batch if current is None else current.unionByName(batch.select(*current.columns))
    return latest_per_key(combined, keys, order)


def current_cohorts(valid_cohorts: DataFrame) -> DataFrame:
    """Latest export of every cohort cell (os, tracker, date, country, age)."""
    return latest_per_key(valid_cohorts.select(*COHORT_CURRENT_COLUMNS), COHORT_CELL_KEY)


def current_spend(valid_spend: DataFrame) -> DataFrame:
    """Latest export of every spend key (date, source, os, country, campaign)."""
    return latest_per_key(valid_spend.select(*SPEND_CURRENT_COLUMNS), SPEND_KEY)


def late_cohort_rows(valid_cohorts: DataFrame, grace_hours: int = 48) -> DataFrame:
    """Rows per install date and network that arrived more than ``grace_hours`` after due."""
    delay = seconds_between_due_and_export("date", "days_after_install", "exported_at")
    grace = grace_hours * 3_600_000_000
    agg = valid_cohorts.groupBy("date", "network").agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(delay > grace).alias("late_rows"),
        F.max(delay).alias("_max_delay"),
    )
    return agg.select(
        "date",
        "network",
        "rows",
        "late_rows",
        F.floor(F.col("_max_delay") / F.lit(3_600_000_000)).cast("long").alias("max_delay_hours"),
    )


def restated_cohort_rows(valid_cohorts: DataFrame) -> DataFrame:
    """Cohort cells exported in more than one version, with first and last revenue."""
    agg = valid_cohorts.groupBy(*COHORT_CELL_KEY).agg(
        F.count_distinct("exported_at").alias("versions"),
        F.min("exported_at").alias("first_exported_at"),
        F.max("exported_at").alias("last_exported_at"),
        F.min_by("revenue", "exported_at").alias("first_revenue"),
        F.max_by("revenue", "exported_at").alias("last_revenue"),
    )
    return agg.where(F.col("versions") >= 2)


def refund_audit(valid_cohorts: DataFrame) -> DataFrame:
    """Refunded revenue per install date and network, against gross revenue."""
    rev = F.col("revenue")
    agg = valid_cohorts.groupBy("date", "network").agg(
        count_if(rev < 0).alias("refund_rows"),
        F.sum(F.when(rev < 0, -rev)).alias("refunded"),
        F.coalesce(F.sum(F.when(rev >= 0, rev)), F.lit(0.0)).alias("gross_revenue"),
    )
    agg = agg.where(F.col("refund_rows") > 0)
    return agg.withColumn(
        "refund_share", F.col("refunded") / (F.col("gross_revenue") + F.col("refunded"))
    )


def cohort_consistency_violations(current: DataFrame) -> DataFrame:
    """Rows of the current cohort table breaking a rule, one row per (row, rule).

    Windows run per cohort (os, tracker, date, country): a handful of ages.
    """
    cohort = Window.partitionBy("os", "tracker", "date", "country")
    earlier = cohort.orderBy("days_after_install").rangeBetween(Window.unboundedPreceding, -1)
    size = F.col("cohort_size")
    framed = current.select(
        *COHORT_CELL_KEY,
        "cohort_size",
        "retained_users",
        "paying_user_size",
        "revenue_total",
        F.min(size).over(cohort).alias("_min_size"),
        F.max(size).over(cohort).alias("_max_size"),
        F.max("revenue_total").over(earlier).alias("_max_total_before"),
        F.max("paying_user_size").over(earlier).alias("_max_payers_before"),
    )
    rules = F.array(
        F.when(F.col("retained_users") > size, F.lit("retained_above_size")),
        F.when(F.col("paying_user_size") > size, F.lit("payers_above_size")),
        F.when((F.col("_min_size") != size) | (F.col("_max_size") != size), F.lit("size_varies")),
        F.when(F.col("_max_total_before") > F.col("revenue_total"), F.lit("total_decreases")),
        F.when(F.col("_max_payers_before") > F.col("paying_user_size"), F.lit("payers_decrease")),
    )
    return framed.select(*COHORT_CELL_KEY, F.explode(rules).alias("rule")).where(F.col("rule").isNotNull())


TRACKER_ATTRIBUTES: tuple[str, ...] = ("network", "campaign", "adgroup", "creative")


def tracker_dimension_history(raw_cohorts: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """Versions of each tracker's attributes over export time (a type-2 dimension).

    A version starts at a tracker's first row and wherever the attributes
    differ from the row before in export order (ties ordered by attributes,
    nulls first). Most trackers never return to attributes they had before:
    their versions follow from the first and last time each set of attributes
    was seen, which are aggregated before any row is moved. Only trackers
    whose attributes alternate are compared row by row.
    """
    attrs = list(TRACKER_ATTRIBUTES)
    rows = raw_cohorts.select("os", "tracker", *attrs, "exported_at").dropna(subset=["os", "tracker"])
    order = [F.col("exported_at").asc_nulls_first()] + [F.col(a).asc_nulls_first() for a in attrs]
    tracker = Window.partitionBy("os", "tracker")
    spans = rows.groupBy("os", "tracker", *attrs).agg(
        F.min("exported_at").alias("exported_at"),
        F.max("exported_at").alias("_last"),
        (F.count("exported_at") < F.count(F.lit(1))).alias("_undated"),
    )
    overlaps = F.col("_undated") | F.coalesce(F.lead("exported_at").over(tracker.orderBy(*order)) <= F.col("_last"), F.lit(False))
    spans = spans.withColumn("_overlaps", overlaps).withColumn("_alternates", F.max("_overlaps").over(tracker))
    alternating = spans.where("_alternates").select("os", "tracker").distinct()
    starts = spans.where("not _alternates").select("os", "tracker", *attrs, "exported_at").unionByName(
        _version_starts(rows.join(alternating, ["os", "tracker"], "left_semi"), order, bucket_minutes)
    )
    versions = tracker.orderBy(*order)
    return starts.select(
        "os",
        "tracker",
        *attrs,
        F.col("exported_at").alias("valid_from"),
        F.lead("exported_at").over(versions).alias("valid_to"),
        F.lead(F.lit(1)).over(versions).isNull().alias("is_current"),
    )


def _version_starts(rows: DataFrame, order: Sequence[Column], bucket_minutes: int) -> DataFrame:
    """The rows whose attributes differ from the tracker's row before.

    To keep a tracker with very many rows from landing in one task, rows that
    repeat the one before are dropped within (tracker, export-time bucket of
    ``bucket_minutes``) partitions first, then across buckets.
    """
    attributes = F.struct(*TRACKER_ATTRIBUTES)
    bucket = F.floor(F.unix_micros("exported_at") / F.lit(bucket_minutes * 60_000_000))
    left = rows.withColumn("_bucket", bucket)
    for keys in (("os", "tracker", "_bucket"), ("os", "tracker")):
        before = F.lag(attributes).over(Window.partitionBy(*keys).orderBy(*order))
        left = left.withColumn("_before", before).where(~F.col("_before").eqNullSafe(attributes)).drop("_before")
    return left.drop("_bucket").where(F.col("exported_at").isNotNull())


def spend_anomalies(
    current_spend_rows: DataFrame, lookback_days: int = 14, min_days: int = 7, threshold: float = 3.0
) -> DataFrame:
    """Days on which a (source, campaign) pair's spend departs sharply from its recent level.

    Daily cost is summed first, so the rolling window runs over at most one
    row per pair and day.
    """
    daily = (
        current_spend_rows.where(F.col("cost").isNotNull() & F.col("date").isNotNull())
        .groupBy("date", "source", "campaign")
        .agg(F.sum("cost").alias("cost"))
    )
    w = (
        Window.partitionBy("source", "campaign")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-lookback_days, -1)
    )
    stats = daily.select(
        "date",
        "source",
        "campaign",
        "cost",
        F.count("cost").over(w).alias("baseline_days"),
        F.avg("cost").over(w).alias("baseline_mean"),
        F.stddev_samp("cost").over(w).alias("baseline_std"),
    )
    flagged = stats.where((F.col("baseline_days") >= min_days) & (F.col("baseline_std") > 0))
    flagged = flagged.withColumn("z", (F.col("cost") - F.col("baseline_mean")) / F.col("baseline_std"))
    return flagged.where(F.abs(F.col("z")) >= threshold)


def spend_share_by_week(current_spend_rows: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each network's share of the week's spend, from the current spend table."""
    per_net = current_spend_rows.groupBy(
        week_start("date").alias("week_start"), source_to_network("source", cfg).alias("network")
    ).agg(F.count(F.lit(1)).alias("rows"), F.sum("cost").alias("cost"))
    per_week = per_net.groupBy(F.col("week_start").alias("_w")).agg(F.sum("cost").alias("week_cost"))
    joined = per_net.join(per_week, per_net["week_start"].eqNullSafe(per_week["_w"]), "left")
    return joined.select(
        "week_start",
        "network",
        "rows",
        "cost",
        "week_cost",
        F.when(F.col("week_cost") != 0, F.col("cost") / F.col("week_cost")).alias("share"),
    )
