"""Removal of long passages that occur earlier in a collection of documents.

A passage counts as repeated when a window of ``size`` consecutive words also starts earlier: in a
document with a smaller id, or further up in the same one. Every later copy's words go and the first
occurrence stays whole.

Sending a hash of every window through a shuffle would cost several times the text itself. The
search therefore works level by level with doubling lengths (5, 10 and 20 words for the usual
window). At each level a window is represented by the smallest hash among its parts of that length,
which equal windows share wherever they stand; only windows whose part occurs more than once go on
to twice the length. The survivors' hashes go into a bit filter of fixed size. A chance hit in it
lets a window go on for nothing but never loses one, and the last level compares whole windows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalwise.llm.exchange import bucket_count, bucket_runs, by_bucket, packed, shared, summed_by_key, unpacked
from pedalwise.llm.words import hashed_words, mix, window_hashes, windows_within
from pedalwise.sources.tables import table_scan

_WORD_AND_SPACE = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over every ``width`` consecutive values, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def _levels(size: int) -> list[int]:
    """Lengths below ``size``, each half of the next, down to about five words."""
    levels = []
    while size >= 10:
        size = (size + 1) // 2
        levels.append(size)
    return levels[::-1]


def _set_bits(filter_bits: np.ndarray, hashes: np.ndarray, log_bits: int) -> np.ndarray:
    slot = mix(hashes) >> np.uint64(64 - log_bits)
    return (filter_bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _candidates(words: np.ndarray, first: np.ndarray, size: int, filters: list, log_bits: int):
    """Which windows may be repeated after the given levels, and their representative at the first."""
    alive, representative = windows_within(first, size), None
    for length, bits in filters:
        if len(alive):
            key = _sliding(window_hashes(words, length), size - length + 1, np.minimum)
            representative = key if representative is None else representative
            alive &= _set_bits(bits, key, log_bits)
    return alive, representative


def _repeated_parts(texts: DataFrame, size: int, length: int, filters, log_bits: int, buckets: int) -> np.ndarray:
    """A bit filter holding every part of ``length`` words that stands for windows at two places or more."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for words in hashed_words(batch.column("text")):
                alive, _ = _candidates(words.hashes, words.first, size, filters.value, log_bits)
                if alive.any():
                    every = window_hashes(words.hashes, length)
                    chosen = np.where(alive, _sliding(every, size - length + 1, np.minimum), 0)
                    margin = np.zeros(size - length, np.uint64)
                    reach = _sliding(np.concatenate([margin, chosen, margin]), size - length + 1, np.maximum)
                    found.append(every[reach == every])
            if found:
                hashes, counts = np.unique(np.concatenate(found), return_counts=True)
                hashes = mix(hashes)  # the parts have small hashes by choice, which would crowd few buckets
                bucket = (hashes >> np.uint64(64 - buckets.bit_length() + 1)).astype(np.int32)
                yield packed(bucket, {"hashes": hashes, "often": np.minimum(counts, 2).astype(np.uint8)})

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, rows in bucket_runs(batches):
            hashes, counts = summed_by_key(unpacked(rows, "hashes", np.uint64),
                                           unpacked(rows, "often", np.uint8).astype(np.int64))
            slots = hashes[counts > 1] >> np.uint64(64 - log_bits)
            bits = np.zeros((1 << log_bits) // buckets, bool)
            bits[slots.astype(np.int64) - bucket * len(bits)] = True
            yield pa.RecordBatch.from_pydict({"bucket": pa.array([bucket], pa.int32()),
                                              "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()])})

    exchanged = by_bucket(texts.mapInArrow(parts, "bucket int, hashes binary, often binary"), buckets)
    whole = np.zeros((1 << log_bits) // 8, np.uint8)
    width = len(whole) // buckets
    for row in exchanged.mapInArrow(filled, "bucket int, bits binary").collect():
        whole[row.bucket * width:(row.bucket + 1) * width] = np.frombuffer(row.bits, np.uint8)
    return whole


def repeated_spans(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 20,
                   log_bits: int = 27) -> DataFrame:
    """Word spans that a window starting earlier also holds: ``(id, version, start, stop)``, stop excluded.

    ``version`` is ``hash(text)``: rows with the same id and text are one document, and other texts of
    that id are documents of their own. Spans of one document may touch or overlap. ``log_bits`` sets the size of the bit filter that is
    sent to the tasks (2**27 bits are 16 MB); it affects speed, not results. Documents with a null id
    or fewer than ``size`` words have no spans and repeat nothing.
    """
    if size < 2:
        raise ValueError("a window needs at least two words")
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    texts = texts.withColumn("version", F.hash("text"))
    spark, buckets = documents.sparkSession, min(bucket_count(texts), 1 << (log_bits - 3))
    filters: list = []
    for length in _levels(size):
        bits = _repeated_parts(texts, size, length, shared(spark, list(filters)), log_bits, buckets)
        filters.append((length, bits))
    filters = shared(spark, filters)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "version"))
            found = []
            for words in hashed_words(batch.column("text")):
                alive, key = _candidates(words.hashes, words.first, size, filters.value, log_bits)
                at = np.flatnonzero(alive)
                if len(at):
                    hashes = window_hashes(words.hashes, size)[at]
                    owner = np.searchsorted(words.first, at, "right") - 1
                    route = hashes if key is None else key[at]
                    found.append((hashes, ids[words.rows][owner], versions[words.rows][owner],
                                  (at - words.first[owner]).astype(np.int32), route))
            if found:
                hashes, owner, version, start, route = (np.concatenate(x) for x in zip(*found))
                order, settled = _later_copies(hashes, owner, version, start)
                hashes, owner, version, start, route = (x[order] for x in (hashes, owner, version, start, route))
                bucket = (mix(route) >> np.uint64(64 - buckets.bit_length() + 1)).astype(np.int32)
                # A copy of an earlier window of this batch is settled; it travels without a hash, to a
                # bucket chosen by its document, so that no popular passage fills a bucket.
                bucket[settled] = owner[settled] % buckets
                yield packed(bucket, {"hashes": np.where(settled, 0, hashes), "owner": owner, "version": version, "start": start})

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in bucket_runs(batches):
            hashes, owner = unpacked(rows, "hashes", np.uint64), unpacked(rows, "owner", np.int64)
            version, start = unpacked(rows, "version", np.int32), unpacked(rows, "start", np.int32)
            order, later = _later_copies(hashes, owner, version, start)
            gone = np.concatenate([order[later & (hashes[order] != 0)], np.flatnonzero(hashes == 0)])
            owner, version, start = owner[gone], version[gone], start[gone]
            order = np.lexsort((start, version, owner))
            owner, version, start = owner[order], version[order], start[order]
            head = np.ones(len(owner), bool)
            head[1:] = (owner[1:] != owner[:-1]) | (version[1:] != version[:-1]) | (start[1:] > start[:-1] + size)
            cuts = np.flatnonzero(head)
            last = np.append(cuts[1:], len(owner)) - 1 if len(cuts) else cuts
            yield pa.RecordBatch.from_pydict({"id": owner[cuts], "version": version[cuts], "start": start[cuts],
                                              "stop": (start[last] + size).astype(np.int32)})

    exchanged = by_bucket(texts.mapInArrow(windows, "bucket int, hashes binary, owner binary, version binary, start binary"), buckets)
    return exchanged.mapInArrow(spans, "id long, version int, start int, stop int")


def _later_copies(hashes: np.ndarray, owner: np.ndarray, version: np.ndarray,
                  start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct windows by (hash, document, start), and which of them follow one of the same hash.

    A document that comes in several rows has each window several times; these are one and the same.
    """
    order = np.lexsort((start, version, owner, hashes))
    new = np.ones(len(order), bool)
    new[1:] = np.any([x[order[1:]] != x[order[:-1]] for x in (hashes, owner, version, start)], axis=0)
    order = order[new]
    later = np.zeros(len(order), bool)
    later[1:] = hashes[order[1:]] == hashes[order[:-1]]
    return order, later


def remove_repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             size: int = 20) -> DataFrame:
    """Documents without the words of passages that occur earlier in the collection.

    Keeps every row and column of ``documents``; ``text_col`` loses the repeated words, each with the
    white space behind it. Adds ``n_words`` and ``n_removed`` (long) and ``kept_sha256``, the digest of
    the kept words joined by single spaces; input columns of these names are replaced. Unaffected
    texts stay as they are, byte for byte. Null and empty texts have no words and stay as they are.
    Rows with a null id are kept unchanged. Rows with the same id and text are one document, which
    does not repeat itself: they are cut alike, and only what occurs earlier elsewhere goes.
    """
    added = ["n_words", "n_removed", "kept_sha256"]
    marks = (repeated_spans(documents, id_col, text_col, size)
             .groupBy("id", "version").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("__spans")))
    documents = documents.drop(*added)
    marks = marks.withColumnsRenamed({"id": "__id", "version": "__version"})
    same = (F.col(id_col).cast("long") == F.col("__id")) & (F.hash(text_col) == F.col("__version"))
    joined = documents.join(marks, same, "left").drop("__id", "__version")
    schema = T.StructType([*documents.schema.fields, T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("kept_sha256", T.StringType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, out = batch.column(text_col).to_pylist(), {name: [] for name in added}
            for i, spans in enumerate(batch.column("__spans").to_pylist()):
                data = (texts[i] or "").encode()
                words = data.split()
                removed = 0
                if spans:
                    gone = np.zeros(len(words), bool)
                    for span in spans:
                        gone[span["start"]:span["stop"]] = True
                    removed = int(gone.sum())
                    pieces = _WORD_AND_SPACE.findall(data)
                    texts[i] = b"".join(p for p, g in zip(pieces, gone) if not g).rstrip().decode()
                    words = [w for w, g in zip(words, gone) if not g]
                out["n_words"].append(len(words) + removed)
                out["n_removed"].append(removed)
                out["kept_sha256"].append(hashlib.sha256(b" ".join(words)).hexdigest())
            columns = [pa.array(texts, f.type) if f.name == text_col else batch.column(f.name)
                       for f in batch.schema if f.name != "__spans"]
            columns += [pa.array(out["n_words"], pa.int64()), pa.array(out["n_removed"], pa.int64()),
                        pa.array(out["kept_sha256"], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return joined.mapInArrow(cut, schema)


def run_remove_repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Per document: its words, how many a passage repeated from earlier on takes, and what is left."""
    return (remove_repeated_passages(table_scan(spark, source, "documents").select("doc_id", "text"))
            .select("doc_id", "n_words", "n_removed", "kept_sha256"))
