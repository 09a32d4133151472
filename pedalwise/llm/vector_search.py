"""Nearest vectors by cosine through one-bit codes.

Every vector is normalised, turned by one random rotation and reduced to the signs of its components.
Together with one stored number per vector, the alignment of the vector with its own code, the signs
give an unbiased estimate of its cosine with a query and a bound for the error. Only vectors whose
upper bound reaches the fifth best lower bound are compared with the query exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalwise.llm.exchange import stored
from pedalwise.sources.tables import table_scan


def rotation(size: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated vectors, and each unit vector's inner product with its own signs."""
    size = vectors.shape[1]
    turned = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ rotation(size)
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(size)


def estimate(codes: np.ndarray, alignment: np.ndarray, queries: np.ndarray, certainty: float):
    """Estimated cosines (queries x vectors), and how far off each vector's estimate may be."""
    size = queries.shape[1]
    turned = (queries / np.linalg.norm(queries, axis=1, keepdims=True) @ rotation(size)).astype(np.float32)
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    cosines = turned @ signs.T / np.sqrt(size) / alignment.astype(np.float32)
    error = certainty * np.sqrt(np.maximum(0, 1 - alignment ** 2)) / alignment / np.sqrt(max(1, size - 1))
    return cosines, error.astype(np.float32)


def cosine(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosines in double precision; equal vectors get exactly equal values."""
    vectors, query = vectors.astype(np.float64), query.astype(np.float64)
    norms = np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((query * query).sum())
    return (vectors * query).sum(axis=1) / norms


def _matrix(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["vector"].to_pylist()), np.float64).reshape(len(table), -1)


def nearest(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5,
            certainty: float = 3.0, block: int = 16384, query_block: int = 2048) -> DataFrame:
    """The ``k`` nearest other vectors of every query row: ``(query_id, rank, id, score)``.

    All rows are candidates. Vectors that are null or zero, hold a null or non-finite component, or have
    a null id take no part, nor do those of another length than most. Ties go to the smaller id; a
    vector never finds itself. Rows that repeat an id count as one vector, the smallest in array order. ``certainty`` scales the error bounds (3: about
    one estimate in 400 lies outside). Vectors and queries meet in blocks of about the given sizes.
    """
    value = F.col(vector_col)
    whole = value.isNotNull() & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & \
        F.exists(value, lambda x: x != 0)
    usable = vectors.where(whole & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), value.cast("array<double>").alias("vector"), is_query.alias("asks"))
    usable = usable.groupBy("id").agg(F.min("vector").alias("vector"), F.bool_or("asks").alias("asks"))
    sizes = usable.groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("n"), F.sum(F.col("asks").cast("int")).alias("q")).orderBy(F.desc("n"), "size").first()
    size, rows, asking = (sizes["size"], sizes.n, sizes.q or 0) if sizes else (1, 0, 0)
    blocks, query_blocks = -(-rows // block) or 1, -(-asking // query_block) or 1

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            codes, alignment = encode(flat) if len(flat) else (flat, flat[:, 0])
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "asks": batch.column("asks"), "alignment": pa.array(alignment, pa.float64()),
                "code": pa.array([c.tobytes() for c in codes], pa.binary()),
                "vector": pa.array([v.tobytes() for v in flat], pa.binary())})

    index = stored(usable.where(F.size("vector") == size).mapInArrow(
        coded, "id long, asks boolean, alignment double, code binary, vector binary"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    data = index.drop("asks").withColumn("v", own(blocks)).withColumn("q", every(query_blocks))
    queries = index.where("asks").select("id", "vector").withColumn("q", own(query_blocks)).withColumn("v", every(blocks))

    def search(vectors_: pa.Table, queries_: pa.Table) -> pa.Table:
        found = {"query_id": [], "id": [], "score": []}
        if len(vectors_) and len(queries_):
            ids, exact = vectors_["id"].to_numpy(), _matrix(vectors_)
            codes = np.frombuffer(b"".join(vectors_["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
            alignment, asked = vectors_["alignment"].to_numpy(), _matrix(queries_)
            query_ids = queries_["id"].to_numpy()
            for at in range(0, len(asked), 256):
                cosines, error = estimate(codes, alignment, asked[at:at + 256], certainty)
                for own_id, query, near in zip(query_ids[at:at + 256], asked[at:at + 256], cosines):
                    low = np.where(ids == own_id, -np.inf, near - error)
                    least = np.partition(low, -k)[-k] if len(low) > k else -np.inf
                    close = np.flatnonzero((near + error >= least) & (ids != own_id))
                    scores = cosine(exact[close], query)
                    best = np.lexsort((ids[close], -scores))[:k]
                    found["query_id"] += [own_id] * len(best)
                    found["id"] += ids[close][best].tolist()
                    found["score"] += scores[best].tolist()
        return pa.table({"query_id": pa.array(found["query_id"], pa.int64()), "id": pa.array(found["id"], pa.int64()),
                         "score": pa.array(found["score"], pa.float64())})

    best = data.groupBy("v", "q").cogroup(queries.groupBy("v", "q")).applyInArrow(
        search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")


def run_nearest(spark: SparkSession, source: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector of the source."""
    embeddings = table_scan(spark, source, "embeddings")
    return nearest(embeddings, F.col("vec_id") % 50 == 0).withColumnRenamed("id", "vec_id")
