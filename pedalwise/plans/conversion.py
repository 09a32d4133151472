"""CSV to Parquet conversion under three codecs, with storage and read comparisons."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession

from pedalwise.operators.cleaning import select_by_type
from pedalwise.sources.csv import csv_scan, csv_scan_columns
from pedalwise.sources.layers import OutputArea
from pedalwise.sources.parquet import CODECS, csv_to_parquet, parquet_scan, parquet_scan_columns, storage_footprint

log = logging.getLogger(__name__)


def _timed_read(df: DataFrame) -> float:
    """Seconds to read every selected column (the ``noop`` sink reads without writing)."""
    began = time.monotonic()
    df.write.format("noop").mode("overwrite").save()
    return time.monotonic() - began


def convert_and_compare(spark: SparkSession, csv_path: str, area_root: str) -> DataFrame:
    """Convert a header CSV dataset to Parquet (none, snappy, zstd) and compare the copies.

    The CSV is read once with inferred types; the three copies go into a fresh run folder of
    ``area_root``. For every dataset the job reads all columns and then only the first text
    and the first numeric column (timings are logged). Returns one row per dataset:
    ``dataset, row_count, size_mb, reduction_pct`` (reduction against the CSV).
    """
    source = csv_scan(spark, csv_path, infer=True)
    schema = source.schema
    text_col, num_col = select_by_type(source)
    run = OutputArea(spark, area_root).start_run()
    copies = {f"parquet_{codec}": csv_to_parquet(source, run.path(f"parquet_{codec}"), codec) for codec in CODECS}
    for name, path in copies.items():
        run.register(name, path)

    reads = {"csv": (lambda: csv_scan_columns(spark, csv_path, schema, schema.fieldNames()),
                     lambda: csv_scan_columns(spark, csv_path, schema, [text_col, num_col]))}
    for name, path in copies.items():
        reads[name] = (lambda p=path: parquet_scan(spark, p),
                       lambda p=path: parquet_scan_columns(spark, p, [text_col, num_col]))
    counts = {}
    for name, (full, pair) in reads.items():
        log.info("%s: full read %.3f s, two-column read (%s, %s) %.3f s", name, _timed_read(full()),
                 text_col, num_col, _timed_read(pair()))
        counts[name] = full().count()
    run.commit()

    datasets = {"csv": (csv_path, "*.csv")}
    datasets.update({name: (path, "*.parquet") for name, path in copies.items()})
    sizes = storage_footprint(spark, datasets, "csv")
    rows = spark.createDataFrame([(k, v) for k, v in counts.items()], "dataset STRING, row_count BIGINT")
    return rows.join(sizes, "dataset").select("dataset", "row_count", "size_mb", "reduction_pct")
