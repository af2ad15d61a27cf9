"""Checks that the exports line up: names, keys, duplicates and freshness.

These are the checks an analyst runs by eye before trusting the weekly
report, turned into DataFrames so they can run on every export.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import count_if

# Unicode white space at either end of a text.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_white_space(c) -> F.Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, _EDGE_SPACE, "")


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: position, type, non-null count and the table's row count.

    One aggregation per table computes every count in a single pass.
    """
    parts = []
    for source, df in tables.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count(F.col(f"`{c}`")).alias(f"_nn_{i}") for i, c in enumerate(df.columns)],
        )
        entries = [
            F.struct(
                F.lit(c).alias("column"),
                F.lit(i + 1).alias("position"),
                F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                F.col(f"_nn_{i}").alias("non_null"),
            )
            for i, c in enumerate(df.columns)
        ]
        parts.append(
            counts.select(F.col("_rows").alias("rows"), F.explode(F.array(*entries)).alias("e")).select(
                F.lit(source).alias("source"),
                F.col("e.column").alias("column"),
                F.col("e.position").cast("int").alias("position"),
                F.col("e.data_type").alias("data_type"),
                F.col("e.non_null").cast("long").alias("non_null"),
                F.col("rows").cast("long").alias("rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_counts(df: DataFrame, column: str, label: str) -> DataFrame:
    """Rows per distinct value of a column (null its own value), tagged with a list name."""
    return df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(label).alias("list"), "value", "rows"
    )


def distinct_key_values(
    kept_cohorts: DataFrame, cohorts: DataFrame, raw_spend: DataFrame
) -> DataFrame:
    """Distinct networks, sources and campaign names on each side, with row counts."""
    return (
        value_counts(kept_cohorts, "network", "cohort_network")
        .unionByName(value_counts(raw_spend, "source", "spend_source"))
        .unionByName(value_counts(cohorts, "campaign_uni", "cohort_campaign"))
        .unionByName(value_counts(raw_spend, "campaign", "spend_campaign"))
    )


def network_check(kept_cohorts: DataFrame) -> DataFrame:
    """Networks left after the exclusion, numbered in ascending code-point order, null first.

    The window runs over the distinct networks only, a small dimension.
    """
    counts = kept_cohorts.groupBy("network").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.orderBy(F.col("network").asc_nulls_first())
    return counts.select("network", "rows", F.row_number().over(w).cast("int").alias("position"))


def distinct_key_counts(kept_cohorts: DataFrame, cohorts: DataFrame, spend: DataFrame) -> DataFrame:
    """Distinct non-null networks after the exclusion and campaigns after the match, in one row.

    A full outer match keeps every row of both sides, so the campaigns are those of either side.
    """
    values = kept_cohorts.select(F.lit("n").alias("kind"), F.col("network").alias("v"))
    for side in (cohorts, spend):
        values = values.unionByName(side.select(F.lit("c").alias("kind"), F.col("campaign_uni").alias("v")))
    return values.agg(
        F.count_distinct(F.when(F.col("kind") == "n", F.col("v"))).alias("networks"),
        F.count_distinct(F.when(F.col("kind") == "c", F.col("v"))).alias("campaigns"),
    )


def campaign_key_lists(cohorts: DataFrame, spend: DataFrame) -> DataFrame:
    """(network, campaign_uni) of every cohort and spend row side by side, repeats kept."""
    return cohorts.select(
        F.lit("cohort").alias("side"), "network", "campaign_uni", F.lit(None).cast("double").alias("cost")
    ).unionByName(spend.select(F.lit("spend").alias("side"), "network", "campaign_uni", "cost"))


def campaign_match_check(key_lists: DataFrame) -> DataFrame:
    """Per (network, campaign_uni): rows on each side, spend cost, and whether both sides have it."""
    is_spend = F.col("side") == "spend"
    agg = key_lists.groupBy("network", "campaign_uni").agg(
        count_if(F.col("side") == "cohort").alias("cohort_rows"),
        count_if(is_spend).alias("spend_rows"),
        F.coalesce(F.sum(F.when(is_spend, F.col("cost"))), F.lit(0.0)).alias("spend_cost"),
    )
    return agg.withColumn("in_both", (F.col("cohort_rows") > 0) & (F.col("spend_rows") > 0))


def campaign_name_near_matches(cohorts: DataFrame, spend: DataFrame) -> DataFrame:
    """Campaign names of one network that differ only in case or surrounding white space."""

    def names(df: DataFrame, name: str, rows: str) -> DataFrame:
        kept = df.where(F.col("network").isNotNull() & F.col("campaign_uni").isNotNull())
        return kept.groupBy("network", F.col("campaign_uni").alias(name)).agg(
            F.count(F.lit(1)).alias(rows)
        ).withColumn(f"_norm_{name}", F.lower(strip_white_space(name)))

    c = names(cohorts, "cohort_campaign", "cohort_rows")
    s = names(spend, "spend_campaign", "spend_rows").withColumnRenamed("network", "_s_network")
    pairs = c.join(
        s,
        (c["network"] == s["_s_network"]) & (c["_norm_cohort_campaign"] == s["_norm_spend_campaign"]),
    ).where(F.col("cohort_campaign") != F.col("spend_campaign"))
    return pairs.select("network", "cohort_campaign", "spend_campaign", "cohort_rows", "spend_rows")


SPEND_KEY = ("date", "source", "os", "country", "campaign")


def duplicate_spend_keys(raw_spend: DataFrame) -> DataFrame:
    """Spend keys present more than once, with the spread of their costs."""
    whole = F.struct(*[F.col(c) for c in raw_spend.columns])
    agg = raw_spend.groupBy(*SPEND_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("cost").alias("distinct_costs"),
        F.min("cost").alias("min_cost"),
        F.max("cost").alias("max_cost"),
        F.count_distinct(whole).alias("_distinct_rows"),
    )
    return agg.where(F.col("rows") >= 2).select(
        *SPEND_KEY,
        "rows",
        "distinct_costs",
        "min_cost",
        "max_cost",
        (F.col("rows") - F.col("_distinct_rows")).alias("exact_repeats"),
    )


def export_freshness(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Rows received and first/last export time per export and install-date text."""
    parts = None
    for name, df in exports.items():
        part = df.select(F.lit(name).alias("export"), F.col("date").alias("date_text"), "exported_at")
        parts = part if parts is None else parts.unionByName(part)
    return parts.groupBy("export", "date_text").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("exported_at").alias("first_exported_at"),
        F.max("exported_at").alias("last_exported_at"),
    )


def country_map_check(countries: DataFrame) -> DataFrame:
    """Problems of the country mapping, one row per (map row, problem).

    Windows run over the mapping itself, a small dimension.
    """

    def blank(c: str) -> F.Column:
        return F.col(c).isNull() | (strip_white_space(c) == "")

    def distinct_with_null(c: str) -> F.Column:
        return F.count_distinct(F.col(c)) + F.max(F.when(F.col(c).isNull(), F.lit(1)).otherwise(F.lit(0)))

    by_name = countries.groupBy(F.col("country_name").alias("_name")).agg(
        distinct_with_null("country_code").alias("_codes")
    )
    by_code = (
        countries.where(F.col("country_code").isNotNull())
        .groupBy(F.col("country_code").alias("_code"))
        .agg(distinct_with_null("country_name").alias("_names"))
    )
    rows = countries.join(by_name, countries["country_name"].eqNullSafe(by_name["_name"]), "left")
    rows = rows.join(by_code, rows["country_code"] == by_code["_code"], "left")
    problems = F.array(
        F.when(blank("country_name"), F.lit("blank_name")),
        F.when(blank("country_code"), F.lit("blank_code")),
        F.when(F.col("_codes") > 1, F.lit("name_mapped_twice")),
        F.when(F.col("_names") > 1, F.lit("code_shared")),
    )
    return rows.select("country_name", "country_code", F.explode(problems).alias("problem")).where(
        F.col("problem").isNotNull()
    )
