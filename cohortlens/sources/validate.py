"""Validated loading of raw exports: typed tables plus quarantines.

Every export row lands in exactly one place: the typed table when it passes
the checks, the quarantine with the first failing check as ``reason``
otherwise. Both outcomes come from one pass over the export: the rows are
tagged once and written as one dataset partitioned by outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.config import DATE_FORMAT
from cohortlens.functions.columns import parse_date
from cohortlens.sources.exports import COHORT_EXPORT_SCHEMA, SPEND_EXPORT_SCHEMA

COHORT_TABLE_COLUMNS: tuple[str, ...] = (
    "os",
    "date",
    "tracker",
    "network",
    "campaign",
    "adgroup",
    "creative",
    "country",
    "days_after_install",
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

COHORT_QUARANTINE_COLUMNS: tuple[str, ...] = (
    "os",
    "date_text",
    "tracker",
    "network",
    "country",
    "days_after_install",
    "cohort_size",
    "exported_at",
    "reason",
)

SPEND_TABLE_COLUMNS: tuple[str, ...] = (
    "date",
    "source",
    "os",
    "country",
    "campaign",
    "cost",
    "impressions",
    "clicks",
    "installs",
    "ecpi",
    "ctr",
    "cvr",
    "exported_at",
)

SPEND_QUARANTINE_COLUMNS: tuple[str, ...] = (
    "date_text",
    "source",
    "os",
    "country",
    "campaign",
    "cost",
    "installs",
    "exported_at",
    "reason",
)

COHORT_TABLE_SCHEMA = T.StructType(
    [T.StructField("os", T.StringType()), T.StructField("date", T.DateType())]
    + [f for f in COHORT_EXPORT_SCHEMA.fields if f.name not in ("date",)]
)

SPEND_TABLE_SCHEMA = T.StructType(
    [T.StructField("date", T.DateType())] + [f for f in SPEND_EXPORT_SCHEMA.fields if f.name != "date"]
)

OUTCOME = "outcome"
LOADED = "loaded"
QUARANTINED = "quarantined"


def tag_cohort_rows(raw_cohorts: DataFrame, date_format: str = DATE_FORMAT) -> DataFrame:
    """Raw cohort rows (tagged with ``os``) with ``date_text``, parsed ``date`` and ``reason``.

    reason: 'bad_date' when the date text does not parse, 'missing_age' when
    the age is null, 'negative_value' when age or cohort size is below 0;
    null for a valid row.
    """
    parsed = parse_date("date", (date_format,))
    age = F.col("days_after_install")
    reason = (
        F.when(parsed.isNull(), F.lit("bad_date"))
        .when(age.isNull(), F.lit("missing_age"))
        .when((age < 0) | (F.col("cohort_size") < 0), F.lit("negative_value"))
    )
    return raw_cohorts.withColumns({"date_text": F.col("date"), "date": parsed, "reason": reason})


def tag_spend_rows(raw_spend: DataFrame, date_format: str = DATE_FORMAT) -> DataFrame:
    """Raw spend rows with ``date_text``, parsed ``date`` and ``reason``.

    reason: 'bad_date' or 'negative_value' (cost or installs below 0); a
    null cost or installs fails neither check.
    """
    parsed = parse_date("date", (date_format,))
    reason = F.when(parsed.isNull(), F.lit("bad_date")).when(
        (F.col("cost") < 0) | (F.col("installs") < 0), F.lit("negative_value")
    )
    return raw_spend.withColumns({"date_text": F.col("date"), "date": parsed, "reason": reason})


def valid_cohort_rows(raw_cohorts: DataFrame) -> DataFrame:
    return tag_cohort_rows(raw_cohorts).where(F.col("reason").isNull()).select(*COHORT_TABLE_COLUMNS)


def quarantined_cohort_rows(raw_cohorts: DataFrame) -> DataFrame:
    return tag_cohort_rows(raw_cohorts).where(F.col("reason").isNotNull()).select(*COHORT_QUARANTINE_COLUMNS)


def valid_spend_rows(raw_spend: DataFrame) -> DataFrame:
    return tag_spend_rows(raw_spend).where(F.col("reason").isNull()).select(*SPEND_TABLE_COLUMNS)


def quarantined_spend_rows(raw_spend: DataFrame) -> DataFrame:
    return tag_spend_rows(raw_spend).where(F.col("reason").isNotNull()).select(*SPEND_QUARANTINE_COLUMNS)


def _write_outcomes(tagged: DataFrame, columns: tuple[str, ...], destination: str) -> None:
    outcome = F.when(F.col("reason").isNull(), F.lit(LOADED)).otherwise(F.lit(QUARANTINED))
    extra = [c for c in ("date_text", "reason") if c not in columns]
    tagged.select(*columns, *extra, outcome.alias(OUTCOME)).write.mode("overwrite").partitionBy(
        OUTCOME
    ).parquet(destination)


def load_cohort_exports(
    spark: SparkSession, raw_cohorts: DataFrame, destination: str
) -> tuple[DataFrame, DataFrame]:
    """Validate cohort exports in one pass and write the table and quarantine.

    ``destination`` receives one dataset partitioned by ``outcome``; returns
    (cohort table, quarantine) read back from it.
    """
    _write_outcomes(tag_cohort_rows(raw_cohorts), COHORT_TABLE_COLUMNS, destination)
    stored = spark.read.parquet(destination)
    table = stored.where(F.col(OUTCOME) == LOADED).select(*COHORT_TABLE_COLUMNS)
    quarantine = stored.where(F.col(OUTCOME) == QUARANTINED).select(*COHORT_QUARANTINE_COLUMNS)
    return table, quarantine


def load_spend_export(
    spark: SparkSession, raw_spend: DataFrame, destination: str
) -> tuple[DataFrame, DataFrame]:
    """Validate the spend export in one pass and write the table and quarantine."""
    _write_outcomes(tag_spend_rows(raw_spend), SPEND_TABLE_COLUMNS, destination)
    stored = spark.read.parquet(destination)
    table = stored.where(F.col(OUTCOME) == LOADED).select(*SPEND_TABLE_COLUMNS)
    quarantine = stored.where(F.col(OUTCOME) == QUARANTINED).select(*SPEND_QUARANTINE_COLUMNS)
    return table, quarantine
