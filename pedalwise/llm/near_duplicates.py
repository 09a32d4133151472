"""Near-duplicate documents by word shingles: sketches, banding and exact verification.

Documents are linked when their sets of five-word shingles have a Jaccard similarity of at least
0.75. A sketch of 192 coordinates per document is filled in rounds: in the first half of the rounds
every shingle is thrown into a random coordinate, in the second half into one given coordinate per
round. A long document fills its sketch in one pass over its shingles, and no coordinate can stay
empty for any document. Two layouts divide the coordinates into 32 bands of six each. Documents that
agree on a whole band are candidates, and only pairs whose full sets pass the threshold become links.
Bands of six keep documents that merely share a common passage from meeting in large numbers.

Equal sets are one class from the start. In the buckets of the bands, a class is first compared with two
hubs only; classes that turn out connected need no further comparison. Those left in unsettled buckets
are compared if they share a shingle that is rare enough: when the shingles of two sets are ordered from
rare to common, the place of the first common one bounds their similarity. A copy with too many changes
of its own thus meets hardly any of the thousands that it resembles, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwise.llm.components import connected_components
from pedalwise.llm.exchange import packed, shared, stored, temporary_tables, unpacked
from pedalwise.llm.words import distinct_shingles, hashed_words, mix
from pedalwise.sources.tables import table_scan

COORDINATES, BAND_ROWS = 192, 6
_LAYOUTS = np.concatenate([np.arange(COORDINATES),
                           np.arange(COORDINATES).reshape(-1, BAND_ROWS * 2).T.ravel()]).reshape(-1, BAND_ROWS)
# Shingles are counted in slots, so that the table every task gets has a fixed size (32 MB). Shingles that
# share a slot only look more common than they are, which costs comparisons but loses none.
SLOTS, SLOT_RANGE = 1 << 22, 1 << 16
_SLOT_ROWS = "bucket int, slots binary, counts binary"


def sketch(owner: np.ndarray, hashes: np.ndarray, documents: int, size: int = COORDINATES) -> np.ndarray:
    """Similarity sketches, one row of ``size`` values per document.

    ``owner`` is the document of each shingle hash. Two documents agree in a coordinate with a
    probability equal to the Jaccard similarity of their sets. Documents without shingles keep the
    largest value everywhere.
    """
    empty = np.iinfo(np.uint64).max
    done = np.full((documents, size), empty, np.uint64)
    open_rows, filling = np.arange(documents), done
    keep = np.uint64((1 << 55) - 1)  # leaves 9 bits for up to 512 rounds
    for turn in range(2 * size):
        if not len(owner):
            break
        drawn = mix(hashes + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        if turn < size:
            coordinate = ((drawn >> np.uint64(32)) % np.uint64(size)).astype(np.int64)
        else:
            coordinate = turn - size
        # The round is the value's leading part, so that earlier rounds win.
        flat = filling.reshape(-1)
        np.minimum.at(flat, owner * size + coordinate, (np.uint64(turn) << np.uint64(55)) | (mix(drawn) & keep))
        still = (filling == empty).any(axis=1)
        if not still.all():
            done[open_rows[~still]] = filling[~still]
            more = still[owner]
            owner, hashes = (np.cumsum(still) - 1)[owner[more]], hashes[more]
            open_rows, filling = open_rows[still], filling[still]
    done[open_rows] = filling
    return done


def _sketches(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in hashed_words(batch.column("text"), lower=True):
            owner, hashes = distinct_shingles(words, shingle)
            documents = len(words.first) - 1
            count = np.bincount(owner, minlength=documents)
            digest = np.zeros((2, documents), np.uint64)
            np.add.at(digest[0], owner, hashes)
            np.add.at(digest[1], owner, mix(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5)))
            rows = sketch(owner, hashes, documents)[:, _LAYOUTS]
            bands = np.zeros(rows.shape[:2], np.uint64)
            for i in range(BAND_ROWS):
                bands = mix(bands + rows[:, :, i])
            bands = mix(bands + np.arange(bands.shape[1], dtype=np.uint64))
            flat = pa.array(bands.view(np.int64).ravel())
            offsets = pa.array(np.arange(documents + 1, dtype=np.int32) * bands.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(words.rows.start, documents), pa.array(count, pa.int64()), pa.array(digest[0].view(np.int64)),
                 pa.array(digest[1].view(np.int64)), pa.ListArray.from_arrays(offsets, flat)],
                ["id", "n_shingles", "digest_1", "digest_2", "bands"])


def _similar(batches: Iterator[pa.RecordBatch], shingle: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) with their texts in, the pairs whose shingle sets pass the threshold out."""
    for batch in batches:
        a, b = (batch.column(c).to_numpy(zero_copy_only=False) for c in "ab")
        _, at, inverse = np.unique(np.concatenate([a, b]), return_index=True, return_inverse=True)
        texts = pa.concat_arrays([batch.column("text_a"), batch.column("text_b")]).take(pa.array(at))
        sets = []
        for words in hashed_words(texts, lower=True):
            owner, hashes = distinct_shingles(words, shingle)
            sets += np.split(hashes, np.searchsorted(owner, np.arange(1, len(words.first) - 1)))
        linked = np.zeros(len(a), bool)
        for i, (x, y) in enumerate(zip(inverse[:len(a)], inverse[len(a):])):
            x, y = sets[x], sets[y]
            if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)) > 0:
                common = int((x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y).sum())
                linked[i] = 100 * common >= percent * (len(x) + len(y) - common)
        yield pa.RecordBatch.from_pydict({"a": a[linked], "b": b[linked]})


def near_duplicate_components(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              shingle: int = 5, percent: int = 75) -> DataFrame:
    """Per document its shingle count and the smallest id of its group of near-duplicates.

    Returns ``(id, n_shingles, component_id, kept)``, ``kept`` marking one document of each group.
    A-Z count as a-z. Documents with fewer than ``shingle`` words have one shingle, their whole
    sequence. Null, empty and blank texts have none and are groups of their own, as are rows with a
    null id. ``percent`` is the least similarity for a link; the sketches are laid out for 75 and more.
    A pair at exactly 0.75 is missed with a probability of about one in ten thousand, one at 0.8 with two
    in a million; a group is only split if all of its links between two parts are missed.
    """
    if percent < 75:
        raise ValueError("the sketches find pairs with a similarity of 75 percent or more")
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    same_set = ["n_shingles", "digest_1", "digest_2"]
    with temporary_tables(documents.sparkSession) as store:
        # Bands take most of the room, so their tables go as soon as the shared buckets are known.
        with temporary_tables(documents.sparkSession) as briefly:
            sketches = briefly(texts.mapInArrow(lambda batches: _sketches(batches, shingle),
                                                "id long, n_shingles long, digest_1 long, digest_2 long, bands array<long>"))
            sets = store(sketches.select("id", *same_set))
            banded = briefly(sketches.where("id IS NOT NULL AND n_shingles > 0").groupBy(same_set)
                             .agg(F.min("id").alias("class_id"), F.min_by("bands", "id").alias("bands")))
            classes = store(banded.drop("bands"))
            members = store(_bucket_members(banded.select("class_id", F.col("n_shingles").alias("size"), "bands")))
        joined = _class_components(members, texts, shingle, percent, store)
        membership = (classes.join(joined, classes.class_id == joined.id, "left")
                      .select(*same_set, F.coalesce("component", "class_id").alias("component")))
        return stored(
            sets.join(membership, same_set, "left")
            .select("id", "n_shingles", F.when(F.col("id").isNull() | (F.col("n_shingles") == 0), F.col("id"))
                    .otherwise(F.col("component")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))))


def _slot_counts(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    """How many sets of this task have a shingle in each slot, packed by range of slots."""
    total = np.zeros(SLOTS, np.int64)
    for batch in batches:
        for words in hashed_words(batch.column("text"), lower=True):
            np.add.at(total, distinct_shingles(words, shingle)[1] % np.uint64(SLOTS), 1)
    slots = np.flatnonzero(total)
    if len(slots):
        yield packed(slots // SLOT_RANGE, {"slots": slots.astype(np.int32), "counts": total[slots]})


def _summed_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SLOTS, np.int64)
    for batch in batches:
        np.add.at(total, unpacked([batch], "slots", np.int32), unpacked([batch], "counts", np.int64))
    slots = np.flatnonzero(total)
    if len(slots):
        yield packed(slots // SLOT_RANGE, {"slots": slots.astype(np.int32), "counts": total[slots]})


def _rare_shingles(batches: Iterator[pa.RecordBatch], counts, shingle: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The rarest shingles of each set, as many as it takes to share one with every set similar to it.

    ``rest`` is the number of the set's shingles from this one on, rarest first. Two sets whose first
    common shingle is this one have no more than the smaller ``rest`` in common.
    """
    for batch in batches:
        ids, least = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("class_id", "least"))
        for words in hashed_words(batch.column("text"), lower=True):
            owner, hashes = distinct_shingles(words, shingle)
            hashes = hashes[np.lexsort((hashes, counts.value[hashes % np.uint64(SLOTS)], owner))]
            size = np.bincount(owner, minlength=len(words.first) - 1)
            rest = np.cumsum(size)[owner] - np.arange(len(owner))
            size, row = size[owner], owner + words.rows.start
            use = (100 + percent) * rest >= percent * (size + least[row])
            yield pa.RecordBatch.from_pydict({"shingle": hashes[use].view(np.int64), "class_id": ids[row[use]],
                                              "size": size[use], "rest": rest[use]})


def _unsettled(members: DataFrame, labels: DataFrame, key: str, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``members`` with their components, where those that share a ``key`` are not all connected yet.

    ``weight`` is the number of classes in the component, ``least`` the size of the key's smallest set.
    """
    weights = labels.groupBy("component").agg(F.count("*").alias("weight"))
    known = labels.join(weights, "component")
    labelled = (members.join(known, members.class_id == known.id, "left")
                .select(*members.columns, F.coalesce("component", "class_id").alias("component"),
                        F.coalesce("weight", F.lit(1)).alias("weight")))
    keys = (labelled.groupBy(key).agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                      F.min("size").alias("least"),
                                      F.max(F.struct("weight", "component"))["component"].alias("largest"))
            .where("low != high").select(key, "least", "largest"))
    return store(labelled.join(keys, key))


def _bucket_members(classes: DataFrame) -> DataFrame:
    """``(bucket, class_id, size)`` of the classes that share a bucket with another."""
    spread = classes.select("class_id", "size", F.explode("bands").alias("bucket"))
    shared_buckets = spread.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    return spread.join(shared_buckets, "bucket")


def _class_components(members: DataFrame, texts: DataFrame, shingle: int, percent: int,
                      store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``(id, component)`` of the classes that verified links connect with others."""
    # All comparisons read their texts from here: only documents that share a bucket can have partners.
    texts = store(texts.join(members.select(F.col("class_id").alias("id")).distinct(), "id", "left_semi"))

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = store(pairs)
        both = pairs
        for end in "ab":
            # Few pairs are broadcast here, so that the other texts are not shuffled.
            needed = texts.join(pairs.select(F.col(end).alias("id")), "id", "left_semi")
            both = both.join(needed.select(F.col("id").alias(end), F.col("text").alias(f"text_{end}")), end)
        return store(both.select("a", "b", "text_a", "text_b")
                      .mapInArrow(lambda batches: _similar(batches, shingle, percent), "a long, b long"))

    # First every class meets only the hub that it shares most buckets with: one comparison each,
    # which already connects the bulk of large groups.
    hubs = members.groupBy("bucket").agg(F.min("class_id").alias("hub"))
    best = (members.join(hubs, "bucket").where("class_id != hub").groupBy("class_id", "hub").count()
            .groupBy("class_id").agg(F.max_by("hub", F.struct("count", -F.col("hub"))).alias("hub")))
    links = verified(best.select(F.col("hub").alias("a"), F.col("class_id").alias("b")))
    labels = connected_components(links, store)

    # Then it meets the hub with most links so far, which is close to what a group's members have in common.
    members = _unsettled(members, labels, "bucket", store)
    degrees = links.groupBy(F.col("a").alias("class_id")).agg(F.count("*").alias("degree"))
    hubs = (members.join(degrees, "class_id").groupBy("bucket")
            .agg(F.max(F.struct("degree", "class_id", "component")).alias("hub")))
    best = (members.join(hubs, "bucket").where("component != hub.component")
            .groupBy("class_id").agg(F.max("hub")["class_id"].alias("hub")))
    found = verified(best.select(F.col("hub").alias("a"), F.col("class_id").alias("b")))
    if not found.isEmpty():
        links = links.union(found)
        labels = connected_components(links, store)

    # What is left in unsettled buckets meets over rare shingles: a set is only compared with those that
    # can still reach the threshold, first with one of each shingle's sets and then with all.
    members = _unsettled(members.select("bucket", "class_id", "size"), labels, "bucket", store)
    if members.isEmpty():
        return labels
    left = members.groupBy("class_id").agg(F.min("least").alias("least"))
    left = store(texts.join(left, texts.id == left.class_id).select("class_id", "least", "text"))
    slots = (left.select("text").mapInArrow(lambda batches: _slot_counts(batches, shingle), _SLOT_ROWS)
             .repartition(SLOTS // SLOT_RANGE, "bucket").mapInArrow(_summed_slots, _SLOT_ROWS))
    counts = np.zeros(SLOTS, np.int64)
    for row in slots.toLocalIterator():
        counts[np.frombuffer(row.slots, np.int32)] = np.frombuffer(row.counts, np.int64)
    counts = shared(texts.sparkSession, counts)
    rare = store(left.mapInArrow(lambda batches: _rare_shingles(batches, counts, shingle, percent),
                                 "shingle long, class_id long, size long, rest long"))
    for one_each in (True, False):
        open_sets = _unsettled(rare, labels, "shingle", store).where(
            (100 + percent) * F.col("rest") >= percent * (F.col("size") + F.col("least")))
        # Sets of a shingle's largest component need not meet each other.
        others = (open_sets.groupBy("shingle").agg(F.max(F.struct("rest", "class_id", "component", "size")).alias("o"))
                  if one_each else open_sets.where("component != largest")
                  .select("shingle", F.struct("rest", "class_id", "component", "size").alias("o")))
        pairs = (open_sets.join(others, "shingle")
                 .where((F.col("component") != F.col("o.component"))
                        & ((100 + percent) * F.least("rest", "o.rest") >= percent * (F.col("size") + F.col("o.size"))))
                 .select(F.least("class_id", "o.class_id").alias("a"), F.greatest("class_id", "o.class_id").alias("b"))
                 .distinct())
        found = verified(pairs)
        if not found.isEmpty():
            links = links.union(found)
            labels = connected_components(links, store)
    return labels


def run_near_duplicate_components(spark: SparkSession, source: str) -> DataFrame:
    """Per document of the source: shingles, group of near-duplicates, and whether it is the one kept."""
    groups = near_duplicate_components(table_scan(spark, source, "documents"))
    return groups.withColumnRenamed("id", "doc_id")
