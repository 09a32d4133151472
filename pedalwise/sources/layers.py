"""Output areas: folders of table snapshots published atomically, rerunnable without deletes.

A run writes every table into its own fresh folder, ``<area>/runs/<run_id>/<table>``, so it
always starts from an empty target and can never mix rows with an earlier or interrupted run.
When all tables are written, the run is published by appending one row per table to the
area's commit log ``<area>/_commits``. Readers resolve each area to its latest committed run:
a run that stopped half-way is never visible, a finished rerun replaces the whole set of
tables at once, and a table missing from the new run is no longer published. Nothing is ever
deleted or overwritten in place, which keeps reruns safe on shared storage; old runs can be
expired by the storage's retention rules.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = ("run_id STRING, table_name STRING, row_count BIGINT, path STRING, format STRING, "
                 "committed_at TIMESTAMP_NTZ")


def new_run_id() -> str:
    """Sortable, unique run id: UTC time then a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:12]}"


class OutputArea:
    """A target area for one family of tables (a layer, a set of published datasets)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def commit_log(self) -> str:
        return f"{self.root}/_commits"

    def start_run(self) -> "Run":
        return Run(self, new_run_id())

    def committed(self) -> DataFrame:
        """Tables of the latest committed run: ``table_name, row_count, path, run_id``."""
        log = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commit_log)
        latest = log.agg(F.max("run_id").alias("run_id"))
        return log.join(latest, "run_id").select("table_name", "row_count", "path", "run_id")

    def read(self, table_name: str) -> DataFrame:
        """The latest committed snapshot of ``table_name``."""
        rows = (self.committed().where(F.col("table_name") == table_name)
                .select("path").limit(1).collect())
        if not rows:
            raise LookupError(f"no committed table {table_name!r} in {self.root}")
        return self.spark.read.parquet(rows[0]["path"])


class Run:
    """One write pass into an output area."""

    def __init__(self, area: OutputArea, run_id: str):
        self.area = area
        self.run_id = run_id
        self.written: dict[str, str] = {}
        self.formats: dict[str, str] = {}

    def path(self, table_name: str) -> str:
        return f"{self.area.root}/runs/{self.run_id}/{table_name}"

    def write(self, table_name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write one table into this run's fresh folder (it fails rather than overwrite)."""
        path = self.path(table_name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.register(table_name, path)

    def register(self, table_name: str, path: str, fmt: str = "parquet") -> str:
        """Record a table this run wrote by other means (``fmt`` is parquet or csv)."""
        self.written[table_name] = path
        self.formats[table_name] = fmt
        return path

    def _read(self, table_name: str) -> DataFrame:
        spark = self.area.spark
        path = self.written[table_name]
        if self.formats.get(table_name, "parquet") == "csv":
            return spark.read.option("header", "true").option("multiLine", "false").csv(path)
        return spark.read.parquet(path)

    def write_all(self, tables: Mapping[str, DataFrame], parallelism: int = 8) -> None:
        """Write several tables, submitting the independent write jobs concurrently."""
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            futures = [pool.submit(self.write, name, df) for name, df in tables.items()]
            for f in futures:
                f.result()

    def row_counts(self) -> DataFrame:
        """``table_name, row_count`` of the tables written so far, read back from storage.

        Counting the stored files (one job over Parquet metadata and row groups) reports what
        was written, not what a recomputation would give.
        """
        parts = [self._read(name).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count")
                 for name in self.written]
        return reduce(DataFrame.unionByName, parts)

    def commit(self) -> DataFrame:
        """Publish every table written by this run; returns ``table_name, row_count``."""
        counts = self.row_counts().collect()
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        entries = [(self.run_id, r["table_name"], int(r["row_count"]), self.written[r["table_name"]],
                    self.formats.get(r["table_name"], "parquet"), now)
                   for r in counts]
        spark = self.area.spark
        spark.createDataFrame(entries, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.area.commit_log)
        return spark.createDataFrame([(name, count) for _, name, count, _, _, _ in entries],
                                     "table_name STRING, row_count BIGINT")


def materialize_layer(spark: SparkSession, root: str, tables: Mapping[str, DataFrame],
                      parallelism: int = 8) -> DataFrame:
    """Write ``tables`` as one fresh, atomically published snapshot of area ``root``."""
    run = OutputArea(spark, root).start_run()
    run.write_all(tables, parallelism)
    return run.commit()
