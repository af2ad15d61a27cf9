"""What readers of the reports saw at earlier times.

Exports keep changing the past: late rows arrive and earlier ones are
restated. Since every row tells when it was exported, any earlier state of the
current tables can be rebuilt from the exports. The functions here do so for
several points in time in a single aggregation, never by one pass per point.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, ReportConfig
from cohortlens.functions.columns import source_to_network
from cohortlens.operators.conform import exclude_networks
from cohortlens.operators.current import COHORT_CELL_KEY, SPEND_KEY, latest_per_key

RUN_END = "run_end"
#: The last install date of one weekly run; the others end whole weeks before or after it.
A_RUN_END = dt.date(2018, 7, 21)

_DAY = 86_400_000_000


def utc_micros(moment: dt.datetime | str) -> int:
    """Microseconds since 1970 of a moment; one without a time zone is in UTC."""
    at = dt.datetime.fromisoformat(moment) if isinstance(moment, str) else moment
    at = at.replace(tzinfo=dt.timezone.utc) if at.tzinfo is None else at
    return (at - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


# --- weekly runs --------------------------------------------------------------


def runs_covering(date: Column, a_run_end: dt.date = A_RUN_END) -> Column:
    """The ends of the weekly runs whose eight install dates hold ``date``.

    A run covers the dates from a week before its end up to its end, both
    included, so the end of one run is also the first date of the next.
    """
    to_end = F.pmod(F.datediff(F.lit(a_run_end), date), F.lit(7))
    end = F.date_add(date, to_end)
    return F.when(to_end == 0, F.array(end, F.date_add(end, 7))).otherwise(F.array(end))


def rows_seen_by_runs(
    valid_rows: DataFrame,
    keys: Sequence[str],
    runs: Collection[dt.date] | None = None,
    a_run_end: dt.date = A_RUN_END,
) -> DataFrame:
    """The current rows as each weekly run saw them, with the run's end in ``run_end``.

    A run takes place when its last install date is over (UTC) and sees what
    was exported before. An install date is in one run or two, so this costs
    an eighth more rows than a single current table, however many runs there
    are. ``runs`` keeps some of them only.
    """
    each = valid_rows.withColumn(RUN_END, F.explode(runs_covering(F.col("date"), a_run_end)))
    if runs is not None:
        each = each.where(F.col(RUN_END).isin(list(runs)))
    over = (F.unix_date(RUN_END).cast("long") + 1) * F.lit(_DAY)
    return latest_per_key(each.where(F.unix_micros("exported_at") < over), (RUN_END, *keys))


# --- several points in time side by side --------------------------------------


def states_at(
    valid_rows: DataFrame, keys: Sequence[str], moments: Mapping[str, dt.datetime | str | None]
) -> DataFrame:
    """One row per key with its values as of each moment, as one struct column each.

    A moment sees the rows exported before it; None sees them all. The struct
    is null where the key had no row yet.
    """
    values = F.struct(*[c for c in valid_rows.columns if c not in keys])
    at = F.unix_micros("exported_at")
    seen = {
        name: at if moment is None else F.when(at < F.lit(utc_micros(moment)), at) for name, moment in moments.items()
    }
    return valid_rows.groupBy(*keys).agg(*[F.max_by(values, time).alias(name) for name, time in seen.items()])


def rows_by_run(valid_rows: DataFrame, keys: Sequence[str], moments: Mapping[str, dt.datetime | str | None]) -> DataFrame:
    """The current rows as of each moment, one below the other, with its name in ``run``."""
    columns = [c for c in valid_rows.columns if c not in keys]
    runs = F.array(*[F.struct(F.lit(name).alias("run"), F.col(name).alias("row")) for name in moments])
    each = states_at(valid_rows, keys, moments).select(*keys, F.inline(runs)).where(F.col("row").isNotNull())
    return each.select("run", *keys, *[F.col(f"row.{c}").alias(c) for c in columns])


def bucket_changes(decided: DataFrame) -> DataFrame:
    """Cohorts whose bucket differs between the runs 'earlier' and 'later'.

    ``decided`` are rows of ``decide_cohorts`` with the ``run`` they belong
    to. A cohort takes the strictest bucket of its rows: 'Blacklist', then
    'Greylist', then 'RON'. Cohorts seen by one run only are left out.
    """
    strictness = F.when(F.col("bucket") == "Blacklist", 2).when(F.col("bucket") == "Greylist", 1).otherwise(0)

    def bucket_in(run: str) -> Column:
        rank = F.max(F.when(F.col("run") == run, strictness))
        return F.when(rank == 2, "Blacklist").when(rank == 1, "Greylist").when(rank == 0, "RON")

    cohorts = decided.groupBy("os", "tracker", "date", "country").agg(
        bucket_in("earlier").alias("old_bucket"),
        bucket_in("later").alias("new_bucket"),
        F.max("cohort_size").alias("cohort_size"),
    )
    return cohorts.where(F.col("old_bucket") != F.col("new_bucket"))


# --- why published figures moved ----------------------------------------------


def _bridge(states: DataFrame, network: Column, measures: Mapping[str, Column], cfg: ReportConfig) -> DataFrame:
    """Published, added, restated and current sums per date, network and measure.

    ``states`` has the structs ``then`` and ``now``; ``network`` and
    ``measures`` are expressions over the columns of either.
    """
    new = F.col("then").isNull()
    sides = F.array(
        F.struct(F.lit("then").alias("state"), F.lit(False).alias("new"), F.col("then").alias("row")),
        F.struct(F.lit("now").alias("state"), new.alias("new"), F.col("now").alias("row")),
    )
    keys = [c for c in states.columns if c not in ("then", "now")]
    rows = states.select(*keys, F.inline(sides)).where(F.col("row").isNotNull()).select(*keys, "state", "new", "row.*")
    kept = exclude_networks(rows.withColumn("network", network), cfg.excluded_networks)
    then, now = F.col("state") == "then", F.col("state") == "now"
    total = lambda rows, value: F.sum(F.when(rows, value.cast("double")).otherwise(0.0))
    sums = kept.groupBy("date", "network").agg(
        *[
            F.struct(
                F.lit(name).alias("measure"),
                total(then, value).alias("published"),
                total(now & F.col("new"), value).alias("added"),
                total(now, value).alias("current"),
            ).alias(name)
            for name, value in measures.items()
        ]
    )
    each = sums.select("date", "network", F.inline(F.array(*measures)))
    restated = F.col("current") - F.col("published") - F.col("added")
    rounded = lambda value: F.round(value, 4) + F.lit(0.0)  # -0.0 becomes 0.0
    return each.select(
        "date",
        "network",
        "measure",
        rounded(F.col("published")).alias("published"),
        rounded(F.col("added")).alias("added"),
        rounded(restated).alias("restated"),
        rounded(F.col("current")).alias("current"),
    )


def report_revision_bridge(
    valid_cohorts: DataFrame,
    valid_spend: DataFrame,
    published_at: dt.datetime | str,
    cfg: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """How installs, day-7 net revenue and cost moved since ``published_at``, per date and network.

    ``published`` + ``added`` + ``restated`` = ``current``: rows that were
    unknown when the report was published add to it, all other differences
    are restatements.
    """
    moments = {"then": published_at, "now": None}
    age = F.col("days_after_install")
    revenue = F.coalesce(F.col("revenue"), F.lit(0.0)) * F.lit(cfg.net_revenue_share)
    cohorts = _bridge(
        states_at(
            valid_cohorts.select(*COHORT_CELL_KEY, "network", "cohort_size", "revenue", "exported_at"),
            COHORT_CELL_KEY,
            moments,
        ),
        F.coalesce("network", F.lit("0")),
        {
            "installs": F.when(age == 0, F.coalesce("cohort_size", F.lit(0))).otherwise(0),
            "d7_net_revenue": F.when(age <= 7, revenue).otherwise(0.0),
        },
        cfg,
    )
    spend = _bridge(
        states_at(valid_spend.select(*SPEND_KEY, "cost", "exported_at"), SPEND_KEY, moments),
        source_to_network("source", cfg),
        {"cost": F.coalesce("cost", F.lit(0.0))},
        cfg,
    )
    return cohorts.unionByName(spend.where(F.col("network").isNotNull()))
