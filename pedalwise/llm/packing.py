"""Packing of tokenised documents into training sequences of a fixed length.

Best-fit decreasing: the longest pieces go first, each into the open sequence with the least room that
still holds it. Which documents have a length does not matter for this, only how many, so the packing
is planned over the counts per length and takes the same small effort for any number of documents. A
segment tree over the possible remaining capacities finds the tightest open sequence in logarithmic
time. The plan is a short table of runs, "pieces number 0 to 999 of length 812 go into sequences 40 to
1039 at offset 1236", which is then joined to the pieces.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalwise.llm.exchange import stored
from pedalwise.sources.tables import table_scan

_CACHED_WORDS = 1_200_000


class _WordIds(dict):
    """Token ids (little-endian 32-bit, as bytes) by word, encoded when first asked for."""

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        encode = Tokenizer.from_file(path).encode
        self.encode = lambda text: encode(text, add_special_tokens=False).ids
        self.folds_case = self.encode("Word") == self.encode("word")
        self.parts_stops = all(self.encode("word" + c) == self.encode("word") + self.encode(c) for c in ".,")

    def __missing__(self, word: bytes) -> bytes:
        # Where the tokenizer allows, forms of a word share one encoding.
        if self.parts_stops and word[-1:] in (b".", b",") and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        elif self.folds_case and word != word.lower():
            ids = self[word.lower()]
        else:
            ids = np.array(self.encode(word.decode()), "<u4").tobytes()
        if len(self) >= _CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids


@lru_cache(maxsize=2)
def _word_ids(path: str) -> _WordIds:
    return _WordIds(path)


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, length: int, end_id: int) -> Iterator[pa.RecordBatch]:
    ids_of, end = _word_ids(tokenizer), np.array([end_id], "<u4").tobytes()
    for batch in batches:
        rows = []
        for doc, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
            ids = b"".join(map(ids_of.__getitem__, (text or "").encode().split())) + end
            for piece, at in enumerate(range(0, len(ids), 4 * length)):
                part = ids[at:at + 4 * length]
                rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
        columns = zip(*rows) if rows else [[]] * 5
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         ["id", "piece", "start", "length", "ids_crc32"])


class _Capacities:
    """Segment tree over remaining capacities: which of them some open sequence has."""

    def __init__(self, largest: int):
        self.leaves = 1 << largest.bit_length()
        self.present = [False] * (2 * self.leaves)

    def mark(self, capacity: int, present: bool) -> None:
        node = capacity + self.leaves
        self.present[node] = present
        while node > 1:
            node //= 2
            self.present[node] = self.present[2 * node] or self.present[2 * node + 1]

    def tightest(self, least: int) -> int | None:
        """The smallest capacity of ``least`` or more that is present."""
        node = least + self.leaves
        while not self.present[node]:
            while node & 1:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.present[2 * node] else 2 * node + 1
        return node - self.leaves


def plan_packing(counts: dict[int, int], length: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing for ``counts`` pieces of each length into sequences of ``length``.

    Returns runs ``(piece length, first, last, per_sequence, sequence, offset)``: of the pieces of
    that length, numbered from 0, those from first to last fill sequences from ``sequence`` on, with
    ``per_sequence`` of them side by side in each from ``offset`` on.
    """
    open_runs: dict[int, list[tuple[int, int]]] = {}
    tree, used, plan = _Capacities(length), 0, []

    def keep(capacity: int, sequence: int, many: int) -> None:
        if capacity and many:
            open_runs.setdefault(capacity, []).append((sequence, many))
            tree.mark(capacity, True)

    for size in sorted(counts, reverse=True):
        left, first = counts[size], 0
        while left:
            capacity = tree.tightest(size)
            if capacity is None:
                capacity, sequence, many = length, used, -(-left // (length // size))
                used += many
            else:
                sequence, many = open_runs[capacity].pop()
                if not open_runs[capacity]:
                    tree.mark(capacity, False)
            each = capacity // size
            full = min(many, left // each)
            rest = min(left - full * each, each - 1) if full < many else 0
            for sequences, fill in ((full, each), (1 if rest else 0, rest)):
                if sequences:
                    plan.append((size, first, first + sequences * fill - 1, fill, sequence, length - capacity))
                    keep(capacity - fill * size, sequence, sequences)
                    first, left = first + sequences * fill, left - sequences * fill
                    sequence, many = sequence + sequences, many - sequences
            keep(capacity, sequence, many)
    return plan


def pack_documents(documents: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   length: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenise, cut and pack documents: one row per piece with its place.

    A document's ids are those of the tokenizer file ``tokenizer``, without special tokens, and then
    ``end_id``. The tokenizer must treat words between white space independently. Only documents of
    more than ``length`` ids are cut. Null and empty texts are a lone ``end_id``. Rows with a null or a
    repeated id are packed like all others. Returns ``(id, piece, start, length, ids_crc32,
    sequence_id, offset)``; ``start`` counts the document's ids before the piece.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    pieces = stored(texts.mapInArrow(lambda batches: _pieces(batches, tokenizer, length, end_id),
                                     "id long, piece int, start long, length long, ids_crc32 long"))
    # Number the pieces of each length without gathering a popular length in one task: count per
    # share of the ids, add up the shares before, and number within the share.
    shares = max(64, 8 * pieces.rdd.getNumPartitions())
    pieces = pieces.withColumn("share", F.pmod(F.xxhash64("id", "piece"), F.lit(shares)).cast("int"))
    counted = stored(pieces.groupBy("length", "share").agg(F.count("*").alias("n")))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    ahead = counted.select("length", "share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"))
    plan = plan_packing({r["length"]: r.n for r in counted.groupBy("length").agg(F.sum("n").alias("n")).collect()}, length)
    runs = documents.sparkSession.createDataFrame(
        plan, "length long, first long, last long, fill long, sequence long, at long")
    within = Window.partitionBy("length", "share").orderBy("id", "piece")
    numbered = (pieces.withColumn("rank", F.row_number().over(within) - 1).join(ahead, ["length", "share"])
                .withColumn("rank", F.col("rank") + F.col("ahead")))
    # A length has few runs; the piece's number tells which of them it belongs to.
    by_length = runs.groupBy("length").agg(F.sort_array(F.collect_list(
        F.struct("first", "last", "fill", "sequence", "at"))).alias("runs"))
    run = F.filter("runs", lambda r: (r["first"] <= F.col("rank")) & (F.col("rank") <= r["last"]))[0]
    return (numbered.join(F.broadcast(by_length), "length").withColumn("run", run)
            .withColumn("nth", F.col("rank") - F.col("run.first"))
            .select("id", "piece", "start", "length", "ids_crc32",
                    (F.col("run.sequence") + F.floor(F.col("nth") / F.col("run.fill"))).alias("sequence_id"),
                    (F.col("run.at") + F.col("nth") % F.col("run.fill") * F.col("length")).alias("offset")))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_pack_documents(spark: SparkSession, source: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; one row per piece with its place."""
    return pack_documents(table_scan(spark, source, "documents"), tokenizer_file()).withColumnRenamed("id", "doc_id")
