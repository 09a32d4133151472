"""Spelling variants: which words of a collection differ by one letter, and which form they go back to.

The words are indexed by grams of variable length. A gram is what is left of a word around one gap: at first
its front half or its back half. A gram dictionary counts the words that hold each gram. While too many do, the
gram is pruned and the word is decomposed further: the gap is halved, so the gram grows. One changed letter
affects all of a word's grams but the one whose gap it falls into. So near words share at least one gram,
their lists are merged gram by gram, and no list grows with the vocabulary: at the latest it holds words that
agree in all letters but one. Every pair that meets in a list is verified.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalwise.llm.exchange import stored, temporary_tables
from pedalwise.llm.words import span_hashes, text_chunks

_WORDS_AT_ONCE = 400_000


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and stop of every maximal run of A-Z, a-z and U+00C0 to U+00FF in UTF-8 texts."""
    folded = data | 0x20
    inside = (folded >= ord("a")) & (folded <= ord("z")) & (data < 0x80)
    accented = data == 0xC3
    inside |= accented
    inside[1:] |= accented[:-1]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    edge = inside[1:] != inside[:-1]
    begins = inside.copy()
    begins[1:] &= edge | first[1:-1]
    ends = inside.copy()
    ends[:-1] &= edge | first[1:-1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def _counted(batches: Iterator[pa.RecordBatch], least_length: int) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def flushed() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()).cast(pa.string()),
                                            pa.array(counts.values(), pa.int64())], ["word", "n"])
        counts.clear()
        return batch

    for batch in batches:
        for _, data, offsets in text_chunks(batch.column(0)):
            data = np.frombuffer(data.tobytes().lower(), np.uint8)  # bytes fold A-Z only
            start, stop = letter_runs(data, offsets)
            letters = np.zeros(len(data) + 1, np.int64)
            np.cumsum((data & 0xC0) != 0x80, out=letters[1:])
            long = letters[stop] - letters[start] >= least_length
            start, stop = start[long], stop[long]
            _, example, n = np.unique(span_hashes(data, start, stop), return_index=True, return_counts=True)
            text = data.tobytes()
            for a, b, many in zip(start[example].tolist(), stop[example].tolist(), n.tolist()):
                counts[text[a:b]] += many
        if len(counts) >= _WORDS_AT_ONCE:
            yield flushed()
    yield flushed()


def count_words(documents: DataFrame, text_col: str = "text", least_length: int = 6, least_count: int = 5) -> DataFrame:
    """``(word, n)``: how often each run of letters occurs, with A-Z lower-cased.

    Words of fewer than ``least_length`` letters or ``least_count`` occurrences are left out. Null texts
    have no words.
    """
    partial = documents.select(F.col(text_col)).mapInArrow(lambda b: _counted(b, least_length), "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _grams(words: DataFrame, gaps: str) -> DataFrame:
    """Rows of ``words`` with the gram around each of ``gaps``, an array of (head, tail) letters to keep."""
    placed = words.withColumn("gap", F.explode(F.expr(gaps))).withColumns({"head": F.col("gap.head"), "tail": F.col("gap.tail")})
    gram = F.xxhash64("base", "head", F.expr("left(word, head)"), F.expr("right(word, tail)"))
    return placed.select("word", "n", "size", "base", "head", "tail", gram.alias("gram"))


def gram_index(words: DataFrame, longest_list: int, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The variable-length grams of every word: ``(word, n, size, base, head, tail, gram)``.

    A gram keeps the ``head`` first and ``tail`` last letters. Words of ``base`` and ``base + 1`` letters
    share a dictionary, so that an inserted letter leaves the other grams as they are; every word is in two.
    Grams that more than ``longest_list`` words hold are replaced by longer ones.
    """
    sized = words.withColumn("size", F.char_length("word"))
    both = sized.withColumn("base", F.explode(F.expr("array(size, size - 1)"))).where("base > 0")
    grams = store(_grams(both, """array(
        struct(0 AS head, CAST(base div 2 AS INT) AS tail), struct(CAST(base - base div 2 AS INT) AS head, 0 AS tail))"""))
    index = []
    while True:
        frequent = store(grams.where("base - head - tail > 1").groupBy("gram").agg(F.count("*").alias("many"))
                         .where(F.col("many") > longest_list).select("gram"))
        if frequent.isEmpty():
            index.append(grams)
            return reduce(DataFrame.union, index)
        index.append(grams.join(frequent, "gram", "left_anti").select(grams.columns))
        half = "(base - head - tail) div 2"
        grams = store(_grams(grams.join(frequent, "gram"), f"""array(
            struct(head, base - head - CAST({half} AS INT) AS tail), struct(CAST(head + {half} AS INT) AS head, tail))"""))


def near_words(index: DataFrame) -> DataFrame:
    """Merge the lists of ``index``: ``(word, n_near, best)`` for words with others at one letter's distance.

    ``best`` is the near word of largest count (ties: the smallest) with its count, negated.
    """
    left, right = (index.select("gram", *(F.col(c).alias(f"{c}_{side}") for c in ("word", "n", "size")),
                                *(["base", "head", "tail"] if side == "l" else [])) for side in "lr")
    pairs = left.join(right, "gram").where("word_l != word_r AND least(size_l, size_r) = base").withColumns({
        "gap": F.expr("base - head - tail"),
        "gap_l": F.expr("substr(word_l, head + 1, size_l - head - tail)"),
        "gap_r": F.expr("substr(word_r, head + 1, size_r - head - tail)")})
    # A letter inserted right at a gap's beginning lies at the end of the gap before it, too, and counts there.
    near = pairs.where("levenshtein(gap_l, gap_r, 1) = 1 AND (head = 0 OR right(gap_l, gap) != right(gap_r, gap))")
    return near.groupBy(F.col("word_l").alias("word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("n_r")).alias("less"), F.col("word_r").alias("word"))).alias("best"))


def _roots(forms: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``(word, root)``: follow ``(word, root)`` links to their ends, doubling the distance each time."""
    while True:
        ahead = forms.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = store(forms.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                               F.col("further").isNotNull().alias("moved")))
        forms = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return forms


def spelling_variants(words: DataFrame, times: int = 5, longest_list: int = 64) -> DataFrame:
    """Group the distinct ``words (word, n)`` that differ by one inserted, deleted or replaced letter.

    A word's ``form`` is its near word of largest count (ties: the smallest in code-point order), if that
    is at least ``times`` the word's own. ``root`` follows the forms to the last one; a word without a form
    is its own root. Returns ``(word, form, root, n, n_near, form_n)``. Words may have any length; an
    empty table gives no rows.
    """
    with temporary_tables(words.sparkSession) as store:
        words = store(words.select("word", "n"))
        near = near_words(gram_index(words, longest_list, store))
        known = F.when(-F.col("best.less") >= times * F.col("n"), F.col("best"))
        found = store(words.join(near, "word", "left").withColumn("known", known).select(
            "word", F.col("known.word").alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            (-F.col("known.less")).alias("form_n")))
        roots = _roots(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")), store)
        return stored(found.join(roots, "word", "left").select(
            "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
