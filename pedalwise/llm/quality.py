"""Document quality classifier on random-indexing word vectors.

Every word has a fixed sparse random index vector. A word's own vector is the sum of the index vectors
of its neighbours all over the collection, so words used alike get similar vectors. Words share a fixed
number of rows by hash, which keeps the table small for any vocabulary. Per document, the mean and the
spread of its words' vectors and its length feed a network with one hidden layer, whose probabilities
are calibrated by a temperature on labelled documents kept out of its training.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalwise.llm.exchange import shared
from pedalwise.llm.words import hashed_words, mix
from pedalwise.sources.tables import table_scan

ROWS, SIZE, _NONZERO, _PARTS = 1 << 14, 32, 2, 16


class Model(NamedTuple):
    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float


def _context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word row's sum of its neighbours' index vectors, for all texts of a task."""
    total = np.zeros(ROWS * SIZE)
    for batch in batches:
        for words in hashed_words(batch.column("text")):
            row = (words.hashes % np.uint64(ROWS)).astype(np.int64) * SIZE
            inner = np.ones(max(0, len(row) - 1), bool)
            starts = words.first[1:-1]
            inner[starts[(starts > 0) & (starts < len(row))] - 1] = False
            for turn in range(_NONZERO):
                drawn = mix(words.hashes + np.uint64(turn + 1))
                place = (drawn % np.uint64(SIZE)).astype(np.int64)
                sign = np.where(drawn >> np.uint64(63), 1.0, -1.0)
                total += np.bincount((row[:-1] + place[1:])[inner], sign[1:][inner], len(total))
                total += np.bincount((row[1:] + place[:-1])[inner], sign[:-1][inner], len(total))
    yield pa.RecordBatch.from_pydict({"part": pa.array(range(_PARTS), pa.int32()),
                                      "sums": pa.array([p.astype(np.float32).tobytes() for p in np.split(total, _PARTS)])})


def word_vectors(texts: DataFrame) -> np.ndarray:
    """The table of word vectors (2 MB), learnt from column ``text`` of all rows."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, data in zip(batch.column("part").to_pylist(), batch.column("sums").to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(data, np.float32).astype(np.float64)
        if sums:
            yield pa.RecordBatch.from_pydict({"part": pa.array(list(sums), pa.int32()),
                                              "sums": pa.array([s.astype(np.float32).tobytes() for s in sums.values()])})

    parts = texts.mapInArrow(_context_sums, "part int, sums binary").repartition(_PARTS, "part")
    table = np.zeros((_PARTS, ROWS * SIZE // _PARTS), np.float32)
    for row in parts.mapInArrow(added, "part int, sums binary").collect():
        table[row.part] = np.frombuffer(row.sums, np.float32)
    table = table.reshape(ROWS, SIZE)
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)


def features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """One row per text: mean and spread of its word vectors and the logarithm of its word count."""
    out = []
    for words in hashed_words(texts):
        count = np.diff(words.first)
        rows = vectors[(words.hashes % np.uint64(ROWS)).astype(np.int64)]
        filled = np.flatnonzero(count)
        mean, square = np.zeros((len(count), SIZE)), np.zeros((len(count), SIZE))
        if len(filled):
            mean[filled] = np.add.reduceat(rows, words.first[filled], axis=0) / count[filled, None]
            square[filled] = np.add.reduceat(rows * rows, words.first[filled], axis=0) / count[filled, None]
        spread = np.sqrt(np.maximum(0, square - mean ** 2))
        out.append(np.column_stack([mean, spread, np.linalg.norm(mean, axis=1), np.log1p(count)]))
    return np.concatenate(out) if out else np.zeros((0, 2 * SIZE + 2))


def _forward(x: np.ndarray, hidden: np.ndarray, output: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    active = np.maximum(0, np.column_stack([x, np.ones(len(x))]) @ hidden)
    return active, np.column_stack([active, np.ones(len(x))]) @ output


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_network(x: np.ndarray, label: np.ndarray, vectors: np.ndarray, units: int = 32, epochs: int = 60,
                seed: int = 3) -> Model:
    """Train the two layers by Adam on four fifths of the rows and the temperature on the others."""
    random = np.random.default_rng(seed)
    mean, scale = (x.mean(axis=0), x.std(axis=0) + 1e-6) if len(x) else (np.zeros(x.shape[1]), np.ones(x.shape[1]))
    x = (x - mean) / scale
    weights = [random.standard_normal((x.shape[1] + 1, units)) * np.sqrt(2 / x.shape[1]), np.zeros(units + 1)]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    aside = np.arange(len(x)) % 5 == 0 if len(x) >= 50 else np.zeros(len(x), bool)
    train, step = np.flatnonzero(~aside), 0
    for _ in range(epochs if len(x) else 0):
        for rows in np.array_split(random.permutation(train), max(1, len(train) // 128)):
            active, logit = _forward(x[rows], *weights)
            wrong = (_sigmoid(logit) - label[rows]) / len(rows)
            back = wrong[:, None] * weights[1][:-1] * (active > 0)
            slopes = [np.column_stack([x[rows], np.ones(len(rows))]).T @ back + 1e-4 * weights[0],
                      np.column_stack([active, np.ones(len(rows))]).T @ wrong + 1e-4 * weights[1]]
            step += 1
            for w, slope, (first, second) in zip(weights, slopes, moments):
                first += 0.1 * (slope - first)
                second += 0.001 * (slope ** 2 - second)
                w -= 0.003 * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    temperature = 1.0
    if aside.any():
        _, logit = _forward(x[aside], *weights)
        loss = lambda t: -np.log(_sigmoid(np.where(label[aside] > 0, logit, -logit) / t) + 1e-12).mean()
        temperature = float(min(np.geomspace(0.5, 10, 60), key=loss))
    return Model(vectors, mean, scale, weights[0], weights[1], temperature)


def train_quality(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", sample: int = 20_000) -> Model:
    """Learn word vectors from all documents and the network from at most ``sample`` labelled ones.

    The sample is drawn by a hash of the id and serves for fitting only. Labels that are null or not 0 or
    1, and labels without a document, are ignored. Without any labels every score is 0.5.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    vectors = shared(documents.sparkSession, word_vectors(texts.select("text")))
    chosen = (labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "label").limit(sample))

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = features(batch.column("text"), vectors.value)
            yield pa.RecordBatch.from_pydict({"label": batch.column("label"),
                                              "x": pa.array([r.tobytes() for r in rows], pa.binary())})

    rows = texts.join(F.broadcast(chosen), "id").select("text", "label")
    fitted = sorted((r.x, r.label) for r in rows.mapInArrow(pooled, "label int, x binary").collect())
    x = np.frombuffer(b"".join(f[0] for f in fitted), np.float64).reshape(len(fitted), 2 * SIZE + 2)
    order = np.random.default_rng(1).permutation(len(x))
    return fit_network(x[order], np.array([f[1] for f in fitted], float)[order], vectors.value)


def score_quality(documents: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``documents`` with a column ``score``, the probability (0 to 1) of good quality.

    A column of that name is replaced. Null and empty texts are scored as documents of no words.
    """
    model = shared(documents.sparkSession, model)
    documents = documents.drop("score")
    schema = T.StructType([*documents.schema.fields, T.StructField("score", T.DoubleType())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model.value
        for batch in batches:
            x = (features(batch.column(text_col), m.vectors) - m.mean) / m.scale
            score = _sigmoid(_forward(x, m.hidden, m.output)[1] / m.temperature)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score, pa.float64())], schema.names)

    return documents.mapInArrow(scored, schema)


def fold(id_col: str, folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def run_score_quality(spark: SparkSession, source: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside fold 2 of 4."""
    documents = table_scan(spark, source, "documents").select("doc_id", "text")
    labels = table_scan(spark, source, "labels").where(fold("doc_id", 4) != 2)
    scored = score_quality(documents, train_quality(documents, labels))
    return scored.select("doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
