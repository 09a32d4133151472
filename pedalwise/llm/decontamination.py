"""Search for benchmark items in documents, allowing for small edits.

An item may occur with up to one edit (a character inserted, dropped or replaced) per 20 characters.
Cut into one piece more than that, at least one piece must occur unchanged. All pieces of all items
are looked up in one pass over each text, and only around a piece that is found does Myers'
bit-parallel algorithm compute the edit distance of the whole item.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwise.llm.exchange import shared
from pedalwise.sources.tables import table_scan

_CHARACTERS_AT_ONCE = 4_000_000


def normalised(text: str | None) -> str:
    """Lower case with single spaces, the form in which items and documents are compared."""
    return " ".join((text or "").lower().split())


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """``budget + 1`` pieces of nearly equal length with their places in ``item``."""
    cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:]) if b > a]


def _whole(text: str, start: int, stop: int) -> bool:
    """Whether ``text[start:stop]`` neither begins nor ends within a word."""
    before, after = text[max(0, start - 1):start + 1], text[stop - 1:stop + 1]
    return not (len(before) == 2 and before.isalnum() or len(after) == 2 and after.isalnum())


def edit_distance_within(pattern: str, text: str) -> tuple[int, int]:
    """Least edit distance of ``pattern`` to any part of ``text``, and where the first such part ends.

    Myers' algorithm: a column of the distance table is kept as two bit vectors of its vertical
    differences, so each character of the text costs a few operations on whole integers.
    """
    places: dict[str, int] = {}
    for i, c in enumerate(pattern):
        places[c] = places.get(c, 0) | 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    up, down, distance = full, 0, len(pattern)
    best = (distance, 0)
    for end, c in enumerate(text, 1):
        match = places.get(c, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        right_up, right_down = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(right_up & top) - bool(right_down & top)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up, down = right_down | ~(diagonal | right_up) & full, right_up & diagonal
        best = min(best, (distance, end))
    return best


class _Matcher:
    """The pieces of a list of items in one automaton."""

    def __init__(self, items: list[tuple[int, str]], per_edit: int):
        from ahocorasick import Automaton

        self.items, self.per_edit, self.automaton = items, per_edit, Automaton()
        for number, (_, item) in enumerate(items):
            for at, piece in pieces(item, len(item) // per_edit):
                self.automaton.add_word(piece, self.automaton.get(piece, ()) + ((number, at, len(piece)),))
        if items:
            self.automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        """``(item id, distance)`` of every item that occurs within its budget of edits."""
        best: dict[int, int] = {}
        seen = set()
        for last, found in self.automaton.iter(text) if self.items else ():
            for number, at, length in found:
                item, start = self.items[number][1], last + 1 - length - at
                budget = len(item) // self.per_edit
                # Hits of the same item at nearly the same place lead to the same comparison.
                place = (number, start // (budget + 1))
                if place in seen or best.get(number) == 0 or budget == 0 and not _whole(text, start, start + len(item)):
                    continue
                seen.add(place)
                region = text[max(0, start - 2 * budget - 1):start + len(item) + 2 * budget + 1]
                distance, _ = edit_distance_within(item, region)
                if distance <= budget:
                    best[number] = min(distance, best.get(number, distance))
        return ((self.items[number][0], distance) for number, distance in sorted(best.items()))


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", per_edit: int = 20) -> DataFrame:
    """Items found in documents: ``(id, item_id, distance)``, one row per document and item.

    One edit per ``per_edit`` characters is allowed. Case and the amount of white space do not count.
    Shorter items must occur unchanged and as whole words. Null and blank items, and null and empty
    documents, match nothing; documents with a null or a repeated id match like all others. A large
    benchmark is searched for in portions of 4 million characters, with one pass over the documents for
    each, so that no task holds more of it at a time.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    portions, portion, size = [], [], 0
    for row in benchmark.select(F.col(item_col).cast("long"), item_text_col).distinct().toLocalIterator():
        item = normalised(row[1])
        if item:
            portion.append((row[0], item))
            size += len(item)
        if size >= _CHARACTERS_AT_ONCE:
            portions.append(shared(documents.sparkSession, portion))
            portion, size = [], 0
    portions.append(shared(documents.sparkSession, portion))

    def matches_of(items):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = _Matcher(items.value, per_edit)
            for batch in batches:
                rows = [(doc, item, distance) for doc, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist())
                        for item, distance in matcher.find(normalised(text))]
                columns = zip(*rows) if rows else [[]] * 3
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32()))],
                                                 ["id", "item_id", "distance"])
        return texts.mapInArrow(search, "id long, item_id long, distance int")

    found = matches_of(portions[0])
    for items in portions[1:]:
        found = found.union(matches_of(items))
    return found


def run_benchmark_matches(spark: SparkSession, source: str) -> DataFrame:
    """Benchmark items that occur in the source's documents, with up to one edit per 20 characters."""
    found = benchmark_matches(table_scan(spark, source, "documents"), table_scan(spark, source, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")
