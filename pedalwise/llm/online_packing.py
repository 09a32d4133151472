"""Packing of documents into training sequences while they are read, with hardly any padding.

Sum-of-squares packing: an array counts the open sequences at every fill level. Each document goes to the
level where it keeps the sum of the squared counts smallest, which avoids piling up sequences that miss the
same few tokens. Every task packs its own documents, so nothing is shuffled and a repeated task changes
nothing else. The few sequences that are still open at the end fill each other up; only there are documents
cut that would fit a sequence whole.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwise.llm.packing import tokenizer_file
from pedalwise.sources.tables import table_scan

_OPEN_SEQUENCES = 4096
_SLICE = 1 << 20
# Contractions, words, numbers, other signs and white space: how byte-level vocabularies part a text.
_PARTS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
_SAFE_CUT = re.compile(r"(?<=[A-Za-z0-9])[ \n]")


@lru_cache(maxsize=2)
def _byte_encoding(path: str):
    """A byte-level BPE tokenizer file as an encoder that writes ids straight into arrays."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    # The files spell bytes that are no visible Latin-1 character as characters from 256 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = sorted(set(range(256)) - set(visible))
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    ranks = {bytes(byte[c] for c in word): i for word, i in content["model"]["vocab"].items() if word not in special}
    return tiktoken.Encoding("bytes", pat_str=_PARTS, mergeable_ranks=ranks, special_tokens=special)


def token_ids(text: str, tokenizer: str) -> np.ndarray:
    """The ids of a whole text; long texts are encoded in slices that begin at a word."""
    encoding, at, parts = _byte_encoding(tokenizer), 0, []
    while at < len(text):
        cut = _SAFE_CUT.search(text, at + _SLICE)
        to = cut.start() if cut else len(text)
        parts.append(encoding.encode_to_numpy(text[at:to], allowed_special="all"))
        at = to
    return np.concatenate(parts).astype("<u4") if parts else np.zeros(0, "<u4")


class SequencePacker:
    """Places pieces ``(document, start, ids, document's ids)`` into sequences of ``length`` ids.

    Finished sequences gather in ``closed``. At most ``most_open`` sequences are open at a time.
    """

    def __init__(self, length: int, most_open: int = _OPEN_SEQUENCES):
        self.length, self.most_open, self.many = length, most_open, 0
        self.counts = np.zeros(length + 1, np.int64)
        self.levels: list[list[list]] = [[] for _ in range(length)]
        self.closed: list[list] = []

    def add(self, document, ids: np.ndarray) -> None:
        """Fill whole sequences with a long document, then place what is left of it."""
        whole = len(ids) - len(ids) % self.length
        for at in range(0, whole, self.length):
            self.closed.append([(document, at, ids[at:at + self.length].copy(), len(ids))])
        if whole < len(ids):
            self._place((document, whole, ids[whole:].copy(), len(ids)))

    def _place(self, piece: tuple) -> None:
        size, counts = len(piece[2]), self.counts
        level = np.flatnonzero(counts[:self.length - size + 1])[::-1]
        # Moving a sequence from one level to another changes the sum of squares by this much; full
        # sequences leave the array, and ties go to the fullest.
        change = np.where(level + size < self.length, 2 * counts[level + size] + 1, 0) - 2 * counts[level] + 1
        if len(level) and change.min() <= 2 * counts[size] + 1:
            best = int(level[change.argmin()])
            sequence = self.levels[best].pop()
            counts[best] -= 1
            self.many -= 1
        else:
            best, sequence = 0, []
        sequence.append(piece)
        if best + size == self.length:
            self.closed.append(sequence)
            return
        self.levels[best + size].append(sequence)
        counts[best + size] += 1
        self.many += 1
        if self.many >= self.most_open:
            self.finish()

    def finish(self) -> None:
        """Fill up the fullest open sequences from the emptiest; what is left parts into powers of two."""
        waiting = deque(s for sequences in self.levels for s in sequences)
        self.levels, self.many = [[] for _ in range(self.length)], 0
        self.counts[:] = 0
        spare: list[tuple] = []
        while waiting:
            sequence = waiting.pop()
            gap = self.length - sum(len(piece[2]) for piece in sequence)
            while gap and (spare or waiting):
                spare = spare or waiting.popleft()
                taken = _take(spare, gap)
                sequence += taken
                gap -= sum(len(piece[2]) for piece in taken)
            if gap:
                spare = sequence
            else:
                self.closed.append(sequence)
        left = sum(len(piece[2]) for piece in spare)
        while left:
            size = 1 << (left.bit_length() - 1)
            self.closed.append(_take(spare, size))
            left -= size


def _take(spare: list[tuple], size: int) -> list[tuple]:
    """Remove pieces of ``size`` ids in all from ``spare``, or all of them; only the last one is cut."""
    taken = []
    while size and spare:
        document, start, ids, total = spare.pop()
        if len(ids) > size:
            spare.append((document, start + size, ids[size:], total))
            ids = ids[:size]
        taken.append((document, start, ids, total))
        size -= len(ids)
    return taken


_PIECES = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def _packed(batches: Iterator[pa.RecordBatch], tokenizer: str, length: int, end_id: int) -> Iterator[pa.RecordBatch]:
    packer, end = SequencePacker(length), np.array([end_id], "<u4")
    number = TaskContext.get().partitionId() << 40

    def closed() -> pa.RecordBatch:
        nonlocal number
        rows = []
        for sequence in packer.closed:
            offset = 0
            for document, start, ids, total in sequence:
                rows.append((document, start, len(ids), zlib.crc32(ids.tobytes()), total, number, offset))
                offset += len(ids)
            number += 1
        packer.closed = []
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 7, _PIECES)],
                                          schema=_PIECES)

    for batch in batches:
        for document, text in zip(batch.column("id"), batch.column("text")):
            packer.add(document.as_py(), np.append(token_ids(text.as_py() or "", tokenizer), end))
            if len(packer.closed) >= _OPEN_SEQUENCES:
                yield closed()
    packer.finish()
    yield closed()


def pack_online(documents: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                length: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenise and pack documents in one pass over them: one row per piece with its place.

    A document's ids are those of the byte-level BPE file ``tokenizer``, without special tokens, and then
    ``end_id``. Sequences hold ``length`` ids, which must be a power of two, or a smaller power of two, of
    which each task writes a few; so none needs padding. Null and empty texts are a lone ``end_id``. Rows
    with a null or repeated id are packed like all others, and an empty table gives no rows. Returns
    ``(id, start, length, ids_crc32, doc_tokens, sequence_id, offset)``; ``start`` counts the document's ids
    before the piece and ``doc_tokens`` all of them.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(lambda batches: _packed(batches, tokenizer, length, end_id),
                            "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def run_pack_online(spark: SparkSession, source: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens without padding; one row per piece."""
    documents = table_scan(spark, source, "documents")
    return pack_online(documents, tokenizer_file("byte_bpe_50k.json")).withColumnRenamed("id", "doc_id")
