"""Helpers for jobs whose tasks exchange packed arrays, and for tables stored between steps.

Counting or comparing billions of hashes one row at a time costs far more in row handling than in
arithmetic. These jobs let each task pack what it found into one row per bucket of the hash space;
Spark shuffles the rows by bucket, and a second task works on its buckets' arrays.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pedalwise.session import checkpoint_root


def stored(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    The copy cuts the lineage, survives the loss of executors and is read instead of recomputed.
    """
    spark = df.sparkSession
    path = posixpath.join(folder or _tables(spark), uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function like ``stored`` whose tables are deleted at the end of the ``with`` block.

    They lie in a new folder of their own. Results that are read after the block must be stored elsewhere.
    """
    folder = posixpath.join(_tables(spark), uuid.uuid4().hex)
    try:
        yield lambda df: stored(df, folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _tables(spark: SparkSession) -> str:
    return posixpath.join(checkpoint_root(spark), "tables")


def bucket_count(df: DataFrame) -> int:
    """Buckets for an exchange fed by ``df``: a power of two that grows with its input splits.

    Four buckets per split keep what one bucket holds in memory independent of the table's size.
    """
    return 1 << max(4, (4 * df.rdd.getNumPartitions() - 1).bit_length())


def packed(bucket: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per distinct ``bucket`` with that bucket's part of every column as bytes."""
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(bucket) else np.zeros(0, int)
    stops = np.append(cuts[1:], len(bucket))
    arrays = {"bucket": pa.array(bucket[cuts].astype(np.int32), pa.int32())}
    for name, values in columns.items():
        values = values[order]
        arrays[name] = pa.array([values[a:b].tobytes() for a, b in zip(cuts, stops)], pa.binary())
    return pa.RecordBatch.from_pydict(arrays)


def unpacked(batches: Iterable[pa.RecordBatch], name: str, dtype) -> np.ndarray:
    """The values of packed column ``name`` of all ``batches`` as one array."""
    return np.frombuffer(b"".join(v for b in batches for v in b.column(name).to_pylist() if v), dtype)


def bucket_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[pa.RecordBatch]]]:
    """Rows sorted by ``bucket``, one bucket's rows at a time."""
    current, rows = None, []
    for batch in batches:
        buckets = batch.column("bucket").to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]]) if len(buckets) else []
        for a, b in zip(cuts, np.append(cuts[1:], len(buckets)) if len(buckets) else []):
            if buckets[a] != current:
                if rows:
                    yield current, rows
                current, rows = int(buckets[a]), []
            rows.append(batch.slice(a, b - a))
    if rows:
        yield current, rows


def by_bucket(df: DataFrame, buckets: int) -> DataFrame:
    """Shuffle packed rows so that each bucket's rows lie together in one task."""
    return df.repartition(buckets, "bucket").sortWithinPartitions("bucket")


def shared(spark: SparkSession, value):
    """Send a value of bounded size to every task once."""
    return spark.sparkContext.broadcast(value)


def summed_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``keys`` in ascending order with the sums of their ``counts``."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    cuts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[cuts], np.add.reduceat(counts, cuts)
