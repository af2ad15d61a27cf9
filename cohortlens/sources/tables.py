"""Storage helpers: whole-output replacement and versioned current tables.

Outputs are written with Spark's own writers. Two patterns keep readers and
restarts safe without a table format:

* ``replace_output`` writes to a hidden staging folder beside the target and
  then swaps it in, so an interrupted run never leaves a half-written output
  under the published name and a rerun converges to the same result;
* ``VersionedTable`` appends ``version=N`` folders and reads the highest one
  that finished, so a merge never overwrites the table it is reading;
* ``CurrentTable`` keeps the latest row per key by date; a batch adds folders
  for the dates it touches and publishes them with a new manifest.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Partition column of stored dates; the rows themselves keep ``date``.
STORED_DATE = "stored_date"
# Rows of one date that a task sorts and writes, about.
TASK_ROWS = 500_000


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def replace_output(
    df: DataFrame,
    path: str,
    format: str = "parquet",
    partition_by: Sequence[str] = (),
    options: dict[str, str] | None = None,
) -> None:
    """Write ``df`` as the whole content of ``path``, replacing what was there.

    The data lands in a staging folder next to the target first; only a
    finished write is moved to the published name. What was published before
    is kept in its subfolder ``_replaced``, which Spark's readers pass over.
    """
    parent, name = path.rstrip("/").rsplit("/", 1)
    attempt = uuid.uuid4().hex
    staging = f"{parent}/_staging_{name}_{attempt}"
    writer = df.write.format(format)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(staging)
    spark = df.sparkSession
    fs, target = _jvm_path(spark, path)
    moves = []
    if fs.exists(target):
        earlier = f"{staging}/_replaced"
        if path_exists(spark, f"{path}/_replaced"):
            moves.append((f"{path}/_replaced", earlier))
        else:
            fs.mkdirs(_jvm_path(spark, earlier)[1])
        moves.append((path, f"{earlier}/{attempt}"))
    for source, destination in [*moves, (staging, path)]:
        if not fs.rename(_jvm_path(spark, source)[1], _jvm_path(spark, destination)[1]):
            raise OSError(f"could not move {source} to {destination}")


class VersionedTable:
    """A table kept as ``<root>/version=N`` folders; the highest finished version is current."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        out = []
        for name in list_children(self.spark, self.root):
            if name.startswith("version=") and path_exists(
                self.spark, f"{self.root}/{name}/_SUCCESS"
            ):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def current_path(self) -> str | None:
        v = self.versions()
        return f"{self.root}/version={v[-1]:08d}" if v else None

    def read(self) -> DataFrame | None:
        path = self.current_path()
        return self.spark.read.parquet(path) if path else None

    def write_next(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` as the next version; an unfinished earlier attempt keeps its number."""
        taken = [
            int(n.split("=", 1)[1]) for n in list_children(self.spark, self.root) if n.startswith("version=")
        ]
        path = f"{self.root}/version={(max(taken) + 1 if taken else 1):08d}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path


class CurrentTable:
    """A table kept by a date column and changed one batch of dates at a time.

    A change writes the rows of the dates it touches to a folder of its own
    and then publishes a manifest, which names the folder of every date. No
    file is ever overwritten: a reader sees the table before or after a
    change, and a job that stops in between leaves it as it was. Folders of
    other dates are neither read nor written.

    A long-running job, such as a stream, doesn't pile up replaced rows: a
    folder that this object wrote is removed once two changes have been
    published since it was current, so that rows read before the latest change
    stay readable. Folders of earlier runs are never removed.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], columns: Sequence[str], by: str = "date"
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = tuple(keys)
        self.columns = tuple(columns)
        self.by = by
        self.manifest = VersionedTable(spark, f"{self.path}/manifest")
        self._written: set[str] = set()
        self._replaced: list[str] = []

    def exists(self) -> bool:
        """True once a batch has been applied, even one without rows."""
        return self.manifest.current_path() is not None

    def _published(self) -> tuple[dict[dt.date, str], T.StructType]:
        """Folder of each date (one manifest row per date) and the stored schema."""
        rows = self.manifest.read().collect()
        schema = T.StructType.fromJson(json.loads(next(r.folder for r in rows if r.date is None)))
        return {r.date: r.folder for r in rows if r.date is not None}, schema

    def read(self, dates: Collection[dt.date] | None = None) -> DataFrame:
        """The current rows, or those of some dates only; a batch must have been applied."""
        folders, schema = self._published()
        paths = [f"{self.path}/{folder}" for date, folder in folders.items() if dates is None or date in dates]
        if not paths:
            return self.spark.createDataFrame([], schema).select(*self.columns)
        return self.spark.read.schema(schema).parquet(*paths).select(*self.columns)

    def replace(self, rows: DataFrame, dates: Collection[dt.date] | None = None) -> None:
        """Make ``rows`` all that the table has of ``dates``, or of all dates; one without rows disappears."""
        stored = rows.select(*self.columns).withColumn(STORED_DATE, F.col(self.by))
        self._publish(stored.hint("rebalance", STORED_DATE), dates)

    def _publish(self, stored: DataFrame, dates: Collection[dt.date] | None) -> None:
        """Write rows, dealt to tasks by ``STORED_DATE``, and name their folders in a new manifest."""
        folders, _ = self._published() if self.exists() else ({}, None)
        folder = f"data/{uuid.uuid4().hex}"
        stored.write.partitionBy(STORED_DATE).parquet(f"{self.path}/{folder}")
        kept = {date: old for date, old in folders.items() if dates is not None and date not in dates}
        for name in list_children(self.spark, f"{self.path}/{folder}"):
            if name.startswith(f"{STORED_DATE}="):
                kept[dt.date.fromisoformat(name.split("=", 1)[1])] = f"{folder}/{name}"
        entries = [(None, stored.drop(STORED_DATE).schema.json()), *sorted(kept.items())]
        self.manifest.write_next(self.spark.createDataFrame(entries, "date date, folder string").coalesce(1))
        self._remove_replaced(set(folders.values()) - set(kept.values()))
        self._written |= {f for f in kept.values() if f.startswith(f"{folder}/")}

    def _remove_replaced(self, replaced: set[str]) -> None:
        """Remove what the change before the latest replaced, if this object wrote it."""
        for folder in self._replaced:
            fs, path = _jvm_path(self.spark, f"{self.path}/{folder}")
            fs.delete(path, True)
        self._replaced = sorted(replaced & self._written)
        self._written -= replaced

    def merge(self, batch: DataFrame) -> set[dt.date]:
        """Add a batch, keeping the latest row per key (see ``latest_per_key``); returns its dates.

        Applying a batch again leaves the table unchanged, and so does an
        older export that arrives late. Rows are moved and sorted by key once,
        both to find the latest of each key and to write them by date; a date
        with very many rows is dealt to several tasks.
        """
        from cohortlens.operators.current import latest_of_dealt

        rows = batch.select(*self.columns).where(F.col(self.by).isNotNull())
        sizes = rows_by_date(rows, self.by)
        dates = set(sizes)
        if self.exists():
            if not dates:
                return dates
            before = self.read(dates)
            sizes.update(rows_by_date(before, self.by))
            rows = before.unionByName(rows)
        large = [F.lit(x) for date, n in sizes.items() if n > TASK_ROWS for x in (date, -(-n // TASK_ROWS))]
        shares = F.coalesce(F.create_map(*large)[F.col(self.by)], F.lit(1)) if large else F.lit(1)
        share = F.pmod(F.xxhash64(*self.keys), shares)
        dealt = rows.withColumns({STORED_DATE: F.col(self.by), "_share": share}).repartition(STORED_DATE, "_share")
        latest = latest_of_dealt(dealt, (STORED_DATE, "_share", *self.keys))
        self._publish(latest.select(*self.columns, STORED_DATE), dates)
        return dates


def rows_by_date(rows: DataFrame, column: str = "date") -> Counter[dt.date]:
    """How many rows each date has: one value per day is collected, however many rows there are."""
    return Counter(dict(rows.where(F.col(column).isNotNull()).groupBy(column).count().collect()))
