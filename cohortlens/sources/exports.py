"""Readers for the three raw exports the report consumes.

* cohort exports of the attribution tracker, one file set per platform;
* the spend export of the ad-spend aggregator;
* the country mapping from spend country names to tracker country codes.

Exports arrive as Parquet or as CSV with human headers ("Days after Install",
"Country " with a trailing space). Either way columns are bound by name and
cast to declared types, never by position, and extra columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.config import ANDROID, IOS

# Declared columns of a cohort export, in export order.
COHORT_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("tracker", T.StringType()),
        T.StructField("network", T.StringType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("adgroup", T.StringType()),
        T.StructField("creative", T.StringType()),
        T.StructField("days_after_install", T.LongType()),
        T.StructField("cohort_size", T.LongType()),
        T.StructField("paying_users", T.LongType()),
        T.StructField("sessions", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("revenue_total", T.DoubleType()),
        T.StructField("time_spent", T.LongType()),
        T.StructField("lifetime_value", T.DoubleType()),
        T.StructField("country", T.StringType()),
        T.StructField("retained_users", T.LongType()),
        T.StructField("paying_user_size", T.LongType()),
        T.StructField("exported_at", T.TimestampType()),
    ]
)

SPEND_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("impressions", T.LongType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("installs", T.LongType()),
        T.StructField("ecpi", T.DoubleType()),
        T.StructField("ctr", T.DoubleType()),
        T.StructField("cvr", T.DoubleType()),
        T.StructField("exported_at", T.TimestampType()),
    ]
)

COUNTRY_MAP_SCHEMA = T.StructType(
    [
        T.StructField("country_name", T.StringType()),
        T.StructField("country_code", T.StringType()),
    ]
)

# Cell texts that a spreadsheet-style CSV reader treats as missing. Kept as a
# parameter because 'NA' is also Namibia's country code.
DEFAULT_NA_VALUES: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def snake_case(header: str) -> str:
    """'Days after Install' -> 'days_after_install'; 'Country ' -> 'country'."""
    return re.sub(r"[^0-9a-zA-Z]+", "_", header.strip()).strip("_").lower()


@dataclass(frozen=True)
class ExportLocations:
    """Where the four exports of one reporting period are stored.

    ``multi_line`` is for CSV exports whose quoted cells hold line breaks.
    """

    cohort_ios: str
    cohort_android: str
    ad_spend: str
    country_map: str
    format: str = "parquet"
    multi_line: bool = False

    @classmethod
    def in_folder(cls, folder: str, format: str = "parquet") -> "ExportLocations":
        """Exports stored as ``<folder>/<table>.<format>``."""
        folder = folder.rstrip("/")
        return cls(
            cohort_ios=f"{folder}/cohort_ios.{format}",
            cohort_android=f"{folder}/cohort_android.{format}",
            ad_spend=f"{folder}/ad_spend.{format}",
            country_map=f"{folder}/country_map.{format}",
            format=format,
        )


def bind_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name and cast them; absent ones become null."""
    present = {c.lower(): c for c in df.columns}
    types = {f.name: f.dataType for f in df.schema.fields}
    cols: list[Column | str] = []
    for field in schema.fields:
        src = present.get(field.name)
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif src == field.name and types[src] == field.dataType:
            cols.append(src)
        else:
            cols.append(F.col(f"`{src}`").cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _na_to_null(df: DataFrame, na_values: Sequence[str]) -> DataFrame:
    na = list(na_values)
    return df.select(
        *[
            F.when(F.col(f"`{c}`").isin(na), F.lit(None)).otherwise(F.col(f"`{c}`")).alias(c)
            for c in df.columns
        ]
    )


def read_csv_export(
    spark: SparkSession,
    path: str,
    renames: dict[str, str] | None = None,
    na_values: Sequence[str] = DEFAULT_NA_VALUES,
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV export with a header row, every cell as text.

    Headers are turned into snake_case names; cells in ``na_values`` become
    null; nothing is trimmed. Types are applied afterwards by name. A large
    file is split over several tasks, which needs every row on one line;
    ``multi_line`` also reads line breaks inside quotes, by one task per file.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    names = renames or {}
    renamed = raw.select(
        *[F.col(f"`{c}`").alias(names.get(c.strip().lower(), snake_case(c))) for c in raw.columns]
    )
    return _na_to_null(renamed, na_values)


def _read(
    spark: SparkSession,
    path: str,
    format: str,
    renames: dict[str, str] | None = None,
    multi_line: bool = False,
) -> DataFrame:
    if format == "csv":
        return read_csv_export(spark, path, renames, multi_line=multi_line)
    return spark.read.format(format).load(path)


def read_cohort_export(
    spark: SparkSession, path: str, os: str, format: str = "parquet", multi_line: bool = False
) -> DataFrame:
    """One platform's cohort export, typed, tagged with its platform in ``os``."""
    df = bind_by_name(_read(spark, path, format, multi_line=multi_line), COHORT_EXPORT_SCHEMA)
    return df.withColumn("os", F.lit(os))


def read_cohort_exports(spark: SparkSession, locations: ExportLocations) -> DataFrame:
    """Both platforms' cohort exports as one table (UNION ALL by column name)."""
    ios = read_cohort_export(spark, locations.cohort_ios, IOS, locations.format, locations.multi_line)
    android = read_cohort_export(spark, locations.cohort_android, ANDROID, locations.format, locations.multi_line)
    return union_platforms(ios, android)


def union_platforms(*frames: DataFrame) -> DataFrame:
    """UNION ALL of platform exports, aligned by column name."""
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def read_spend_export(
    spark: SparkSession, path: str, format: str = "parquet", multi_line: bool = False
) -> DataFrame:
    """The spend export, typed; date stays text until it is validated."""
    return bind_by_name(_read(spark, path, format, multi_line=multi_line), SPEND_EXPORT_SCHEMA)


def read_country_map(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Country name -> code mapping. CSV headers 'Singular' and 'Country ' are recognised."""
    renames = {"singular": "country_name", "country": "country_code"} if format == "csv" else None
    return bind_by_name(_read(spark, path, format, renames), COUNTRY_MAP_SCHEMA)


@dataclass(frozen=True)
class RawExports:
    """The raw exports of one reporting period, typed but otherwise as received."""

    cohorts: DataFrame
    spend: DataFrame
    countries: DataFrame


def read_exports(spark: SparkSession, locations: ExportLocations) -> RawExports:
    return RawExports(
        cohorts=read_cohort_exports(spark, locations),
        spend=read_spend_export(spark, locations.ad_spend, locations.format, locations.multi_line),
        countries=read_country_map(spark, locations.country_map, locations.format),
    )
