"""The tree of common beginnings in a collection of dialogues, for training texts that share their prefixes.

Every distinct sequence of first turns is a node. The tree is found by truncation: start with the longest
dialogues, merge what ends at this depth with what is left of longer ones, strip the last turn, and group
again. Sums over subtrees are carried along, so each node is complete when its depth has been reached.

Dialogues that share a beginning are peeled together in one task, down to the deepest beginning that too
many dialogues share. These crowded beginnings are few, and one last task peels them in the same way from
what the tasks before have summed up. Both kinds of tasks grow with the square root of the collection.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalwise.llm.exchange import shared, stored, temporary_tables

_KEY = 16
_IDS_AT_ONCE = 1 << 16
_ROWS_AT_ONCE = 1 << 14
_BRANCH = "path binary, words array<long>, n_convs long, conv_id long, n_children long, n_leaves long, saved_tokens long"
_NODE = f"key binary, parent binary, parent_conv_id long, depth long, {_BRANCH}"


class _Branch:
    """What lies above a node: a path that leads there, and sums over the subtree found so far."""

    __slots__ = ("path", "words", "convs", "first", "children", "leaves", "saved")

    def __init__(self, path, words, convs, first, children=0, leaves=0, saved=0):
        self.path, self.words, self.convs, self.first = path, words, convs, first
        self.children, self.leaves, self.saved = children, leaves, saved

    def merge(self, other: "_Branch") -> None:
        self.convs += other.convs
        self.first = min(self.first, other.first)
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved


def _key(path: bytes, depth: int) -> bytes:
    return path[_KEY * (depth - 1):_KEY * depth] if depth else b""


def peel(branches: list[_Branch], floor: int) -> tuple[list[tuple], list[_Branch]]:
    """Finish all nodes deeper than ``floor``; returns them as rows, and what is left at ``floor``.

    Nodes right above the floor have no ``parent_conv_id`` yet, as their parents may have more dialogues.
    """
    ended: dict[int, list[_Branch]] = {}
    for branch in branches:
        ended.setdefault(len(branch.path) // _KEY, []).append(branch)
    nodes: list[tuple] = []
    alive: dict[bytes, _Branch] = {}
    children: list[tuple[bytes, bytes, _Branch]] = []
    for depth in range(max(ended, default=floor), floor - 1, -1):
        for branch in ended.pop(depth, ()):
            key = _key(branch.path, depth)
            if key in alive:
                alive[key].merge(branch)
            else:
                alive[key] = branch
        nodes += [(key, parent, alive[parent].first if depth > floor else None, depth + 1, None, None,
                   b.convs, b.first, b.children, b.leaves, b.saved) for key, parent, b in children]
        if depth == floor:
            break
        children, shorter = [], {}
        for key, node in alive.items():
            node.leaves = node.leaves or 1
            node.saved += (node.convs - 1) * node.words[depth - 1]
            parent = _key(node.path, depth - 1)
            children.append((key, parent, node))
            stump = _Branch(node.path, node.words, node.convs, node.first, 1, node.leaves, node.saved)
            if parent in shorter:
                shorter[parent].merge(stump)
            else:
                shorter[parent] = stump
        alive = shorter
    return nodes, list(alive.values())


def _peeled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Peel each bucket's branches down to the crowded beginning that they share.

    What is left there comes as a row with a path.
    """
    rows = (row for batch in batches for row in batch.to_pylist())
    done: list[tuple] = []
    for _, group in groupby(rows, lambda row: row["bucket"]):
        group = list(group)
        floor = group[0]["floor"]
        nodes, left = peel([_Branch(r["path"], r["words"], r["n_convs"], r["conv_id"], r["n_children"], r["n_leaves"],
                                    r["saved_tokens"]) for r in group], floor)
        done += nodes
        done += [(_key(b.path, floor), None, None, floor, b.path[:_KEY * floor], b.words[:floor], b.convs, b.first,
                  b.children, b.leaves, b.saved) for b in left]
        if len(done) >= _ROWS_AT_ONCE:
            yield _table(done)
            done = []
    yield _table(done)


def _table(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), *[pa.int64()] * 5]
    names = [field.split()[0] for field in _NODE.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 11, types)], names)


def _placed(batches: Iterator[pa.RecordBatch], crowded) -> Iterator[pa.RecordBatch]:
    """Add each path's deepest crowded beginning, and the one turn longer beginning that its bucket shares."""
    for batch in batches:
        floors, buckets = [], []
        for path in batch.column("path").to_pylist():
            depth, floor = len(path) // _KEY, 0
            while floor < depth and _key(path, floor + 1) in crowded.value:
                floor += 1
            floors.append(floor)
            buckets.append(_key(path, min(floor + 1, depth)))
        yield batch.append_column("floor", pa.array(floors, pa.int64())).append_column("bucket", pa.array(buckets, pa.binary()))


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chain the turns' digests, so that a digest stands for all turns up to its own."""
    for batch in batches:
        ends, paths = [], []
        for turns in batch.column("digests").to_pylist():
            key, path = b"", []
            for digest in turns:
                key = hashlib.blake2b(key + digest, digest_size=_KEY).digest()
                path.append(key)
            ends.append(key)
            paths.append(b"".join(path))
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(ends, pa.binary()), pa.array(paths, pa.binary()),
                                          batch.column("words")], ["conv_id", "key", "path", "words"])


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of ids with the same key as comma-joined texts."""
    for batch in batches:
        rows = []
        for key, run in groupby(zip(batch.column("key").to_pylist(), batch.column("conv_id").to_pylist()), lambda r: r[0]):
            ids = [i for _, i in run]
            rows += [(key, ids[at], ",".join(map(str, ids[at:at + _IDS_AT_ONCE]))) for at in range(0, len(ids), _IDS_AT_ONCE)]
        columns = zip(*rows) if rows else [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.binary(), pa.int64(), pa.string()])],
                                         ["key", "first", "ids"])


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's texts, which come in order, joined by commas."""
    current, digest = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
            if key == current:
                digest.update(b",")
            else:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = key, hashlib.sha256()
            digest.update(ids.encode())
        yield _ends(done)
    yield _ends([(current, digest.hexdigest())] if digest else [])


def _ends(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
                                      ["key", "ends_sha256"])


def _conversation_paths(turns: DataFrame, conversations: DataFrame | None, conversation: str, order: str, speaker: str,
                        text: str) -> DataFrame:
    role, said = (F.coalesce(F.col(c), F.lit("")) for c in (speaker, text))
    turn = F.struct(F.col(order).cast("long").alias("at"),
                    F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, said))).alias("digest"),
                    F.regexp_count(said, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    rows = turns.select(F.col(conversation).cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        ids = conversations.select(F.col(conversation).cast("long").alias("conv_id"))
        rows = rows.union(ids.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType)))
    ordered = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.col("turns.digest").alias("digests"), F.col("turns.words").alias("words")).mapInArrow(
        _paths, "conv_id long, key binary, path binary, words array<long>")


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, conversation: str = "conv_id",
                      order: str = "turn", speaker: str = "role", text: str = "text", least_crowd: int = 1000) -> DataFrame:
    """One row per distinct beginning of the dialogues in ``turns``, the empty one included.

    ``conversations`` may list further ids, of dialogues without turns. Returns ``conv_id`` (the smallest
    member), ``depth`` in turns, ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves``,
    ``saved_tokens`` (words that need no second reading when the subtree's beginnings are shared) and
    ``ends_sha256`` of the sorted ids that end here. Turns with a null number come first; equal numbers have
    a fixed order. Null speakers and texts are empty, and rows without a conversation id are left out. No
    dialogues give no rows. A dialogue's turns must fit into memory at 24 bytes each.
    """
    spark = turns.sparkSession
    with temporary_tables(spark) as store:
        paths = store(_conversation_paths(turns, conversations, conversation, order, speaker, text))
        ids = (paths.select("key", "conv_id").repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
               .mapInArrow(_joined_ids, "key binary, first long, ids string"))
        ends = ids.repartition("key").sortWithinPartitions("key", "first").mapInArrow(_hashed_ids, "key binary, ends_sha256 string")
        none = [F.lit(0).cast("long").alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]
        distinct = store(paths.groupBy("key").agg(
            F.first("path").alias("path"), F.first("words").alias("words"), F.count("*").alias("n_convs"),
            F.min("conv_id").alias("conv_id")).select("path", "words", "n_convs", "conv_id", *none))

        total = distinct.agg(F.sum(F.length("path"))).first()[0] or 0
        crowd = max(least_crowd, math.isqrt(total // _KEY))
        keys = F.expr(f"explode(transform(sequence(1, length(path), {_KEY}), at -> substring(path, at, {_KEY})))")
        crowded = (distinct.where("length(path) > 0").select(keys.alias("key")).groupBy("key").agg(F.count("*").alias("n"))
                   .where(F.col("n") > crowd).select("key"))
        # At most one in ``crowd`` beginnings is crowded, so this set grows with the square root of the turns.
        crowded = shared(spark, {bytes(row.key) for row in crowded.collect()})

        placed = distinct.mapInArrow(lambda b: _placed(b, crowded), f"{_BRANCH}, floor long, bucket binary")
        peeled = store(placed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_peeled, _NODE))
        left = peeled.where("path IS NOT NULL").groupBy("key").agg(
            F.first("path").alias("path"), F.first("words").alias("words"), F.sum("n_convs").alias("n_convs"),
            F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")))
        top = store(left.drop("key").withColumns({"floor": F.lit(0).cast("long"), "bucket": F.lit(b"")})
                    .coalesce(1).mapInArrow(_peeled, _NODE))
        nodes = peeled.where("path IS NULL").union(top.withColumn("n_leaves", F.greatest("n_leaves", F.lit(1))))
        parents = top.select(F.col("key").alias("parent"), F.col("conv_id").alias("found"))
        return stored(nodes.join(F.broadcast(parents), "parent", "left").join(ends, "key", "left").select(
            "conv_id", "depth", F.coalesce("parent_conv_id", "found").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
            "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
