"""Parquet conversion, scans and storage footprints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CODECS = ("none", "snappy", "zstd")


def csv_to_parquet(df: DataFrame, path: str, codec: str) -> str:
    """Write ``df`` as Parquet with ``codec`` (none, snappy or zstd) into a new folder."""
    if codec not in CODECS:
        raise ValueError(f"codec must be one of {CODECS}")
    df.write.mode("errorifexists").option("compression", codec).parquet(path)
    return path


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def parquet_scan_columns(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read only ``columns``: the Parquet reader fetches just those column chunks."""
    return spark.read.parquet(path).select(*columns)


def dataset_bytes(spark: SparkSession, datasets: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Summed bytes of each dataset's data files: ``dataset, bytes``.

    ``datasets`` maps a name to (folder, file glob). File sizes come from the file listing
    (``binaryFile`` without its content column), so no file is read.
    """
    parts = [spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(folder)
             .agg(F.sum("length").alias("bytes")).select(F.lit(name).alias("dataset"), "bytes")
             for name, (folder, glob) in datasets.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def storage_footprint(spark: SparkSession, datasets: Mapping[str, tuple[str, str]], baseline: str) -> DataFrame:
    """Size in MB (bytes / 10^6) of each dataset and its reduction against ``baseline`` in percent."""
    sizes = dataset_bytes(spark, datasets).withColumn("size_mb", F.col("bytes") / F.lit(1e6))
    base = sizes.where(F.col("dataset") == baseline).select(F.col("size_mb").alias("_base"), F.lit(0).alias("_k"))
    return (sizes.withColumn("_k", F.lit(0)).join(F.broadcast(base), "_k")
            .select("dataset", "size_mb", ((F.lit(1.0) - F.col("size_mb") / F.col("_base")) * F.lit(100.0))
                    .alias("reduction_pct")))
