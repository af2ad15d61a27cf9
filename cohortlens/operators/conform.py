"""Reconcile the two exports so they can be matched.

The tracker and the spend aggregator spell networks, platforms, campaigns
and countries differently. These transformations bring both sides to one
spelling: cohort rows get a platform, a parsed date, the network exclusion,
a zero fill and the spend side's campaign spelling (``campaign_uni``); spend
rows get a network, a country code, the tracker's OS spelling and a cost per
install.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, ReportConfig
from cohortlens.functions.columns import (
    normalize_os,
    parse_date,
    ratio,
    source_to_network,
    unify_campaign,
    weeks_after_install,
)
from cohortlens.operators.joins import small_dimension

# The cohort columns the report keeps, in report order.
COHORT_COLUMNS: tuple[str, ...] = (
    "date",
    "tracker",
    "network",
    "campaign",
    "adgroup",
    "creative",
    "days_after_install",
    "cohort_size",
    "paying_users",
    "sessions",
    "revenue",
    "revenue_total",
    "time_spent",
    "lifetime_value",
    "country",
    "os",
    "retained_users",
    "paying_user_size",
)

CONFORMED_COHORT_COLUMNS: tuple[str, ...] = (
    "date",
    "os",
    "tracker",
    "network",
    "campaign",
    "campaign_uni",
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

CONFORMED_SPEND_COLUMNS: tuple[str, ...] = (
    "date",
    "source",
    "network",
    "os",
    "country_full",
    "country_code",
    "campaign",
    "campaign_uni",
    "cost",
    "impressions",
    "clicks",
    "installs",
    "ecpi",
    "ctr",
    "cvr",
    "spend_cpi",
)


def select_cohort_columns(df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Keep the report's cohort columns, and those to ``carry`` along; fails if one is missing."""
    missing = [c for c in (*carry, *COHORT_COLUMNS) if c not in df.columns]
    if missing:
        raise ValueError(f"cohort export lacks columns {missing}")
    return df.select(*carry, *COHORT_COLUMNS)


def exclude_networks(df: DataFrame, networks: Sequence[str], column: str = "network") -> DataFrame:
    """Drop rows whose network is exactly one of ``networks``; null networks stay."""
    return df.filter(~F.coalesce(F.col(column).isin(list(networks)), F.lit(False)))


def fill_missing(df: DataFrame, keep: Sequence[str] = ("date",)) -> DataFrame:
    """Replace every null by 0, or by '0' in text columns (NaN counts as null).

    Columns in ``keep`` are left alone. Date and timestamp columns are never
    touched by the fill.
    """
    numeric = [
        f.name
        for f in df.schema.fields
        if f.name not in keep and f.dataType.typeName() in ("long", "integer", "double", "float", "short")
    ]
    text = [f.name for f in df.schema.fields if f.name not in keep and f.dataType.typeName() == "string"]
    out = df
    if numeric:
        out = out.fillna(0, subset=numeric)
    if text:
        out = out.fillna("0", subset=text)
    return out


def excluded_cohorts(
    raw_cohorts: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG, carry: Sequence[str] = ()
) -> DataFrame:
    """Typed cohort rows with a parsed date, after the network exclusion, before the fill."""
    typed = select_cohort_columns(raw_cohorts, carry)
    if dict(typed.dtypes)["date"] != "date":
        typed = typed.withColumn("date", parse_date("date", cfg.date_formats))
    return exclude_networks(typed, cfg.excluded_networks)


def conform_cohorts(
    raw_cohorts: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG, carry: Sequence[str] = ()
) -> DataFrame:
    """Cohort rows ready to be matched to spend.

    Input: both platforms' exports, tagged with ``os`` and unioned by name.
    Every row counts, repeats included. Unparseable dates become null;
    excluded networks go; every other null becomes 0 or '0'; ages get a
    rounded week number; campaigns get the spend side's spelling. Columns to
    ``carry`` come first and unchanged.
    """
    kept = excluded_cohorts(raw_cohorts, cfg, carry)
    filled = fill_missing(kept, keep=("date", *carry))
    return filled.select(
        *carry,
        "date",
        "os",
        "tracker",
        "network",
        "campaign",
        unify_campaign("network", "os", "campaign", cfg).alias("campaign_uni"),
        "adgroup",
        "creative",
        "country",
        "days_after_install",
        weeks_after_install("days_after_install").alias("weeks_after_install"),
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


def country_lookup(
    spend: DataFrame,
    countries: DataFrame,
    cfg: ReportConfig = DEFAULT_CONFIG,
    name_column: str = "country_full",
) -> DataFrame:
    """Add ``country_code`` to spend rows by country name.

    Left join; null matches null, and a name mapped twice doubles the row.
    The mapping is a small dimension and is broadcast once its size is
    checked.
    """
    mapping = small_dimension(
        countries.select(
            F.col("country_name").alias("_map_name"), F.col("country_code").alias("country_code")
        ),
        cfg.broadcast_max_rows,
    )
    joined = spend.join(mapping, spend[name_column].eqNullSafe(mapping["_map_name"]), "left")
    return joined.drop("_map_name")


def conform_spend(
    raw_spend: DataFrame,
    countries: DataFrame,
    cfg: ReportConfig = DEFAULT_CONFIG,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Spend rows ready to be matched to cohorts.

    Country name -> code, 'A' -> 'a' in the OS, source -> network, parsed
    date, and ``spend_cpi`` = cost / installs with signed infinity on zero
    installs. Every row counts, repeats included. Columns to ``carry`` come
    first and unchanged.
    """
    date = F.col("date") if dict(raw_spend.dtypes)["date"] == "date" else parse_date("date", cfg.date_formats)
    prepared = raw_spend.select(
        *carry,
        date.alias("date"),
        "source",
        source_to_network("source", cfg).alias("network"),
        normalize_os("os").alias("os"),
        F.col("country").alias("country_full"),
        "campaign",
        F.col("campaign").alias("campaign_uni"),
        "cost",
        "impressions",
        "clicks",
        "installs",
        "ecpi",
        "ctr",
        "cvr",
    )
    looked_up = country_lookup(prepared, countries, cfg)
    return looked_up.withColumn("spend_cpi", ratio("cost", "installs")).select(*carry, *CONFORMED_SPEND_COLUMNS)
