"""Column expressions of the cohort report.

Every function here maps columns to a column and stays inside Spark's
generated code: no Python runs per row. None of them depends on session
settings such as ANSI mode or the session time zone.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.config import DATE_FORMAT, DEFAULT_CONFIG, ReportConfig

POS_INF = float("inf")
NEG_INF = float("-inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Division the way the report's spreadsheet arithmetic behaves.

    n / d when d is not 0; +infinity when d is 0 and n > 0; -infinity when d
    is 0 and n < 0; null when either side is null or both are 0. Plain ``/``
    would raise under ANSI mode and ``try_divide`` would turn the infinities
    into nulls, which changes the bid decisions downstream.
    """
    n = _col(numerator).cast("double")
    d = _col(denominator).cast("double")
    return (
        F.when(d != 0, F.try_divide(n, d))
        .when((d == 0) & (n > 0), F.lit(POS_INF))
        .when((d == 0) & (n < 0), F.lit(NEG_INF))
    )


def is_finite(c: Column | str) -> Column:
    """True for a non-null value that is neither infinity nor NaN."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(POS_INF))


def infinite_to_null(c: Column | str) -> Column:
    """The value, or null where it is +/-infinity."""
    x = _col(c)
    return F.when(F.abs(x) != F.lit(POS_INF), x)


def parse_date(text: Column | str, formats: Sequence[str] = (DATE_FORMAT,)) -> Column:
    """Parse date text; text that fits none of the formats becomes null."""
    t = _col(text)
    parsed = [F.try_to_date(t, fmt) for fmt in formats]
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)


def normalize_os(os: Column | str) -> Column:
    """Replace every capital 'A' by 'a' ('Android' -> 'android').

    Lower-casing the whole text would break the 'iOS' match, and 'ANDROID'
    deliberately becomes 'aNDROID', which matches no cohort platform.
    """
    return F.translate(_col(os), "A", "a")


def source_to_network(source: Column | str, cfg: ReportConfig = DEFAULT_CONFIG) -> Column:
    """Spend aggregator source -> tracker network name; null for unknown sources."""
    s = _col(source)
    expr = None
    for src, net in cfg.source_to_network:
        expr = (F.when(s == src, net) if expr is None else expr.when(s == src, net))
    return expr if expr is not None else F.lit(None).cast("string")


def text_before_first(c: Column, sep: str) -> Column:
    """Text before the first ``sep``; the whole text when it has none."""
    return F.substring_index(c, sep, 1)


def text_before_last(c: Column, sep: str) -> Column:
    """Text before the last ``sep``; the whole text when it has none."""
    tail = F.substring_index(c, sep, -1)
    head_len = F.length(c) - F.length(tail) - F.lit(len(sep))
    return F.when(F.instr(c, sep) > 0, F.substring(c, F.lit(1), head_len)).otherwise(c)


def unify_campaign(
    network: Column | str,
    os: Column | str,
    campaign: Column | str,
    cfg: ReportConfig = DEFAULT_CONFIG,
) -> Column:
    """Rewrite a tracker campaign name into the spend export's spelling.

    Vungle: the spend side cuts names at the first '_', or at the last '_'
    when the name contains the long-name marker. AdColony: the spend side
    prefixes the game and platform. Every other network is unchanged.
    Text is compared exactly, case and spaces included.
    """
    net, o, camp = _col(network), _col(os), _col(campaign)
    vungle = (
        F.when(F.instr(camp, cfg.vungle_marker) > 0, text_before_last(camp, "_"))
        .otherwise(text_before_first(camp, "_"))
    )
    expr = F.when(net == "Paid:Video:Vungle", vungle)
    for platform, prefix in cfg.adcolony_prefixes:
        expr = expr.when((net == "Paid:Video:AdColony") & (o == platform), F.concat(F.lit(prefix), camp))
    return expr.otherwise(camp)


def weeks_after_install(age: Column | str) -> Column:
    """Cohort age in weeks, rounded half to even (ages 0-3 -> 0, 4-10 -> 1)."""
    return F.bround(_col(age).cast("double") / F.lit(7.0), 0).cast("long")


def week_start(date: Column | str) -> Column:
    """The Monday on or before the date."""
    return F.trunc(_col(date), "week")


def on_day(age: Column | str, day: int, value: Column | str) -> Column:
    """``value`` on the row of the given cohort age, else 0 (null age -> 0)."""
    return F.when(_col(age) == day, _col(value)).otherwise(F.lit(0))


def net_revenue_until(
    age: Column | str, day: int, revenue: Column | str, share: float
) -> Column:
    """Revenue times the net share on rows of age <= day, else 0."""
    return F.when(_col(age) <= day, _col(revenue) * F.lit(float(share))).otherwise(F.lit(0.0))


def seconds_between_due_and_export(
    install_date: Column | str, age: Column | str, exported_at: Column | str
) -> Column:
    """Microseconds from a row's due time (install date 00:00 UTC + age days) to its export.

    Computed on epoch numbers so the result does not depend on the session
    time zone.
    """
    due_micros = (F.unix_date(_col(install_date)).cast("long") + _col(age).cast("long")) * F.lit(
        86_400_000_000
    )
    return F.unix_micros(_col(exported_at)) - due_micros


def any_null(cols: Iterable[Column | str]) -> Column:
    """True when any of the columns is null."""
    out = None
    for c in cols:
        term = _col(c).isNull()
        out = term if out is None else (out | term)
    return out if out is not None else F.lit(False)


def all_not_null(cols: Iterable[Column | str]) -> Column:
    return ~any_null(cols)


def count_if(cond: Column) -> Column:
    """Number of rows where the condition is true (null counts as false)."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def sum_or_zero(c: Column | str) -> Column:
    """Sum skipping nulls, 0 when the group has no non-null value."""
    return F.coalesce(F.sum(_col(c)), F.lit(0))
