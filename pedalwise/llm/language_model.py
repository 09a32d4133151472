"""Language-model scores of documents by context-tree weighting, beside a plain word-count baseline.

The model predicts a text byte by byte, each byte as eight binary choices. For every choice there is an
estimate (Krichevsky-Trofimov) after 0, 1, ... 5 preceding bytes. Context-tree weighting mixes them all:
a context's weight against its longer extensions follows from how well each would have coded the
training text. The sum of the logarithms is the text's code length.

The tree holds every context of the training texts and grows with them, so it is never in one place.
Texts are stored in chunks. Each chunk sends its distinct 6-byte strings to buckets by the 3 bytes before
the last, where the tree grows below these contexts and every string gets its chances. Only the levels
of 0 to 2 bytes, whose size has a bound, go to all tasks. The finished scores return to the chunks, which
add them up by document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwise.llm.exchange import bucket_count, bucket_runs, by_bucket, packed, shared, stored, summed_by_key, unpacked
from pedalwise.llm.quality import fold
from pedalwise.llm.words import hashed_words, mix
from pedalwise.sources.tables import table_scan

DEPTH, _TOP, _FREQUENT, _CHUNK = 5, 2, 1 << 18, 12 << 20
_NO_ID = -(1 << 63)
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_END = np.uint64(1)
_EIGHT = np.uint64(8)


def _words_only(text: str | None) -> bytes:
    return b" ".join((text or "").encode().translate(_LOWER).split())


def _contexts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each text and its end: the byte with the 5 before it, as one integer.

    Also returns where each text begins. Texts are lower-cased words with single spaces; the end and
    what precedes a text are line breaks.
    """
    pad = b"\n" * DEPTH
    data = np.frombuffer(pad + b"".join(t + pad for t in texts), np.uint8)
    grams = np.zeros(len(data) - DEPTH, np.uint64)
    for i in range(DEPTH + 1):
        grams = grams << _EIGHT | data[i:len(data) - DEPTH + i]
    lengths = np.array([len(t) for t in texts], np.int64)
    begins = np.cumsum(lengths + DEPTH) - lengths - DEPTH
    edges = np.zeros(len(grams) + 1, np.int8)
    edges[begins] += 1
    edges[begins + lengths + 1] -= 1
    return grams[np.cumsum(edges[:-1], dtype=np.int8) > 0], np.cumsum(lengths + 1) - lengths - 1


def _slices(texts: list, size: int = 1 << 20) -> Iterator[slice]:
    """Runs of texts of about ``size`` bytes."""
    begin = total = 0
    for i, text in enumerate(texts):
        total += len(text)
        if total >= size:
            yield slice(begin, i + 1)
            begin, total = i + 1, 0
    if begin < len(texts):
        yield slice(begin, len(texts))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive arguments (Stirling's series from 8 upwards)."""
    shift = np.zeros_like(x)
    for _ in range(8):
        low = x < 8
        shift = np.where(low, shift - np.log(np.where(low, x, 1)), shift)
        x = np.where(low, x + 1, x)
    return shift + (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x ** 3)


def _choice(byte: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
    """The node of a byte's binary choice number ``bit`` (the bits before it), and which way it goes."""
    bit = np.uint64(bit)
    return np.uint64(1) << bit | byte >> _EIGHT - bit, byte >> np.uint64(7) - bit & np.uint64(1)


def _choices(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes (context and bits so far) with the counts of zeros and ones that followed."""
    keys, zeros, ones = [], [], []
    for bit in range(8):
        node, way = _choice(grams & np.uint64(255), bit)
        key = grams >> _EIGHT << _EIGHT | node
        cuts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        one = np.add.reduceat(counts * way.astype(np.int64), cuts)
        keys.append(key[cuts])
        ones.append(one)
        zeros.append(np.add.reduceat(counts, cuts) - one)
    order = np.argsort(keys := np.concatenate(keys))
    return keys[order], np.concatenate(zeros)[order], np.concatenate(ones)[order]


def _summed(keys: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    cuts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, int)
    return [keys[cuts], *(np.add.reduceat(c[order], cuts) if len(cuts) else c for c in columns)]


def _weighted(keys, zeros, ones, below):
    """A level of the tree: each node's chance of a one, weight against its extensions, log-likelihood.

    ``below`` is the sum of the extensions' log-likelihoods, or None on the deepest level.
    """
    own = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)
    chance = (ones + 0.5) / (zeros + ones + 1.0)
    if below is None:
        return chance, np.ones(len(keys)), own
    return chance, 1 / (1 + np.exp(np.clip(below - own, -60, 60))), np.logaddexp(own, below) - np.log(2)


def _longer(keys: np.ndarray, levels: list, one: np.ndarray) -> np.ndarray:
    """Mix the chances ``one`` of longer contexts (NaN where there are none) with those of ``levels``, longest first."""
    for level, nodes, chance, weight in levels:
        if len(nodes):
            wanted = keys & np.uint64((1 << 8 * (level + 1)) - 1)
            at = np.minimum(np.searchsorted(nodes, wanted), len(nodes) - 1)
            here, share = chance[at], weight[at]
            one = np.where(nodes[at] == wanted, np.where(np.isnan(one), here, share * here + (1 - share) * one), one)
    return one


def grow_branches(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The tree below whole contexts of 3 bytes, for sorted ``grams`` with how often each was seen, 0 included.

    Returns every gram's chances of a one in its eight choices by contexts of 3 to 5 bytes, NaN where none
    was seen, and what the nodes of 2 bytes need: keys, zeros, ones and the branches' log-likelihoods.
    """
    chances = np.full((8, len(grams)), np.nan, np.float32)
    seen = counts > 0
    if not seen.any():
        return chances, [np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    keys, zeros, ones = _choices(grams[seen], counts[seen])
    below, levels = None, []
    for level in range(DEPTH, _TOP, -1):
        chance, weight, likelihood = _weighted(keys, zeros, ones, below)
        levels.append((level, keys, chance, weight))
        keys, zeros, ones, below = _summed(keys & np.uint64((1 << 8 * level) - 1), zeros, ones, likelihood)
    for bit in range(8):
        node, _ = _choice(grams & np.uint64(255), bit)
        chances[bit] = _longer(grams >> _EIGHT << _EIGHT | node, levels, np.full(len(grams), np.nan))
    return chances, [keys, zeros, ones, below]


def grow_top(keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray) -> list:
    """The levels of 2, 1 and 0 bytes from the summed ends of all branches."""
    levels = []
    for level in range(_TOP, -1, -1):
        chance, weight, likelihood = _weighted(keys, zeros, ones, below)
        levels.append((level, keys, chance, weight))
        if level:
            keys, zeros, ones, below = _summed(keys & np.uint64((1 << 8 * level) - 1), zeros, ones, likelihood)
    return levels


def log10_chances(grams: np.ndarray, chances: np.ndarray, top: list) -> np.ndarray:
    """Log10 probability of each gram's last byte after the bytes before it."""
    total = np.zeros(len(grams))
    for bit in range(8):
        node, way = _choice(grams & np.uint64(255), bit)
        one = _longer(grams >> _EIGHT << _EIGHT | node, top, chances[bit].astype(np.float64))
        one = np.where(np.isnan(one), 0.5, one)
        total += np.log10(np.where(way > 0, one, 1 - one))
    return total


def _count_words(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [w.hashes for w in hashed_words(batch.column("text"), lower=True)]
        keys, counts = np.unique(np.concatenate([*found, np.full(len(batch), _END)]), return_counts=True)
        yield packed((mix(keys) % np.uint64(buckets)).astype(np.int32), {"keys": keys, "counts": counts.astype(np.int64)})


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for bucket, rows in bucket_runs(batches):
        keys, counts = summed_by_key(unpacked(rows, "keys", np.uint64), unpacked(rows, "counts", np.int64))
        yield pa.RecordBatch.from_pydict({
            "bucket": pa.array([bucket], pa.int32()), "keys": pa.array([keys.tobytes()]), "counts": pa.array([counts.tobytes()]),
            "tokens": pa.array([int(counts.sum())]), "distinct": pa.array([len(keys)])})


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents in chunks of about 12 MB: ids, which are learnt from, and the compressed words."""
    first, made = TaskContext.get().partitionId() << 32, 0
    ids, learn, texts, size = [], [], [], 0

    def chunk() -> pa.RecordBatch:
        data = b"\n".join(texts)
        return pa.RecordBatch.from_pydict({
            "bucket": pa.array([first + made], pa.int64()), "ids": pa.array([ids], pa.list_(pa.int64())),
            "learn": pa.array([learn], pa.list_(pa.bool_())), "size": pa.array([len(data)], pa.int64()),
            "texts": pa.array([pa.compress(data, codec="zstd", asbytes=True)], pa.binary())})

    for batch in batches:
        for i, text, known in zip(batch.column("id").to_pylist(), batch.column("text"), batch.column("learn").to_pylist()):
            ids.append(i)
            learn.append(bool(known))
            texts.append(_words_only(text.as_py()))
            size += len(texts[-1])
            if size >= _CHUNK:
                yield chunk()
                made += 1
                ids, learn, texts, size = [], [], [], 0
    if ids:
        yield chunk()


def _texts_of(chunk: dict) -> list[bytes]:
    return pa.decompress(chunk["texts"], chunk["size"], codec="zstd", asbytes=True).split(b"\n")


def _branch(grams: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each gram, by the 3 bytes before its last."""
    return (mix(grams >> _EIGHT & np.uint64(0xFFFFFF)) % np.uint64(buckets)).astype(np.int32)


def tree_scores(rows: DataFrame, buckets: int) -> DataFrame:
    """Log10 probability ``(id, score)`` of each row's ``text`` by the tree of the rows that ``learn`` marks."""
    chunks = stored(rows.select("id", "text", "learn").mapInArrow(
        _chunks, "bucket long, ids array<long>, learn array<boolean>, size long, texts binary"))
    ends = {"keys": np.uint64, "zeros": np.int64, "ones": np.int64, "below": np.float64}

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each chunk's distinct grams with how often its training texts have them."""
        for chunk in (c for batch in batches for c in batch.to_pylist()):
            texts, keys, counts = _texts_of(chunk), [], []
            for learn in (True, False):
                part = [t for t, known in zip(texts, chunk["learn"]) if known == learn]
                for some in _slices(part):
                    k, c = np.unique(_contexts(part[some])[0], return_counts=True)
                    keys.append(k)
                    counts.append(c * learn)
            k, c = summed_by_key(np.concatenate(keys), np.concatenate(counts))
            sent = packed(_branch(k, buckets), {"keys": k, "counts": c.astype(np.uint32)})
            yield pa.RecordBatch.from_arrays([*sent.columns, pa.array([chunk["bucket"]] * len(sent), pa.int64())],
                                             [*sent.schema.names, "chunk"])

    def grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, rows in bucket_runs(batches):
            sizes = [len(v) // 8 for b in rows for v in b.column("keys").to_pylist()]
            grams, places = np.unique(unpacked(rows, "keys", np.uint64), return_inverse=True)
            counts = np.bincount(places, unpacked(rows, "counts", np.uint32), len(grams)).astype(np.int64)
            chances, end = grow_branches(grams, counts)
            places = np.split(places.astype(np.int32), np.cumsum(sizes)[:-1])
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([bucket], pa.int32()), "grams": pa.array([grams.tobytes()]), "chances": pa.array([chances.tobytes()]),
                "chunks": pa.array([[c for b in rows for c in b.column("chunk").to_pylist()]], pa.list_(pa.int64())),
                "places": pa.array([[p.tobytes() for p in places]], pa.list_(pa.binary())),
                **{name: pa.array([column.tobytes()], pa.binary()) for name, column in zip(ends, end)}})

    def regrouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: unpacked([batch], name, kind) for name, kind in ends.items()}
            yield packed((mix(columns["keys"] >> _EIGHT) % np.uint64(16)).astype(np.int32), columns)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in bucket_runs(batches):
            sums = _summed(*(unpacked(rows, name, kind) for name, kind in ends.items()))
            yield pa.RecordBatch.from_pydict({name: pa.array([column.tobytes()]) for name, column in zip(ends, sums)})

    binaries = ", ".join(f"{name} binary" for name in ends)
    branches = stored(by_bucket(chunks.mapInArrow(wanted, "bucket int, keys binary, counts binary, chunk long"), buckets).mapInArrow(
        grown, f"part int, grams binary, chances binary, chunks array<long>, places array<binary>, {binaries}"))
    top = by_bucket(branches.select(*ends).mapInArrow(regrouped, f"bucket int, {binaries}"), 16).mapInArrow(added, binaries).collect()
    top = [np.frombuffer(b"".join(row[name] for row in top), kind) for name, kind in ends.items()]
    order = np.argsort(top[0])
    top = shared(rows.sparkSession, grow_top(*(column[order] for column in top)))

    def returned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The grams' scores for each chunk that has them, in the order in which it sent them."""
        for row in (r for batch in batches for r in batch.to_pylist()):
            grams = np.frombuffer(row["grams"], np.uint64)
            scores = log10_chances(grams, np.frombuffer(row["chances"], np.float32).reshape(8, -1), top.value).astype(np.float32)
            yield pa.RecordBatch.from_pydict({
                "bucket": pa.array(row["chunks"], pa.int64()), "part": pa.array([row["part"]] * len(row["chunks"]), pa.int32()),
                "scores": pa.array([scores[np.frombuffer(p, np.int32)].tobytes() for p in row["places"]], pa.binary())})

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in bucket_runs(batches):
            rows = [row for batch in rows for row in batch.to_pylist()]
            chunk = next(row for row in rows if row["part"] is None)
            found = sorted((row["part"], row["scores"]) for row in rows if row["part"] is not None)
            texts, slices = _texts_of(chunk), []
            for some in _slices(texts):
                grams, begins = _contexts(texts[some])
                distinct, place = np.unique(grams, return_inverse=True)
                slices.append((begins, distinct, place.astype(np.int32)))
            keys = np.unique(np.concatenate([distinct for _, distinct, _ in slices]))
            scores = np.zeros(len(keys))
            scores[np.argsort(_branch(keys, buckets), kind="stable")] = np.frombuffer(b"".join(s for _, s in found), np.float32)
            yield pa.RecordBatch.from_pydict({"id": pa.array(chunk["ids"], pa.int64()), "score": np.concatenate([
                np.add.reduceat(scores[np.searchsorted(keys, distinct)][place], begins) for begins, distinct, place in slices])})

    both = chunks.selectExpr("bucket", "NULL AS part", "NULL AS scores", "ids", "size", "texts").union(
        branches.select("part", "grams", "chances", "chunks", "places").mapInArrow(returned, "bucket long, part int, scores binary")
        .selectExpr("*", "NULL AS ids", "NULL AS size", "NULL AS texts"))
    return by_bucket(both, buckets).mapInArrow(summed, "id long, score double")


def score_texts(documents: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document by models learnt from the rows that ``learn`` selects.

    Returns ``(id, n_tokens, n_known, train_tokens, base_score, score)``. Tokens are a document's words
    with A-Z lower-cased, and one end. ``base_score`` is the log10 probability by smoothed word counts,
    ``score`` that by the context tree; ``n_known`` counts tokens that the training texts hold. Null and
    empty texts are a lone end. Rows are scored one by one, so repeated ids are added up; rows with a
    null id count as one document, to which the smallest long belongs, too. Without training texts every byte is a coin toss per bit.
    """
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), learn.alias("learn"))
    spark, buckets = documents.sparkSession, max(16, bucket_count(rows) // 4)
    training = rows.where("learn").select("text")
    words = by_bucket(training.mapInArrow(lambda b: _count_words(b, buckets), "bucket int, keys binary, counts binary"), buckets)
    counts = stored(words.mapInArrow(_add_counts, "bucket int, keys binary, counts binary, tokens long, distinct long"))
    totals = counts.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    tokens, distinct = totals[0], totals[1]
    scale = np.log10(tokens + 0.5 * (distinct + 1))

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, often = unpacked([batch], "keys", np.uint64), unpacked([batch], "counts", np.int64)
            kept = often * _FREQUENT >= tokens
            yield pa.RecordBatch.from_pydict({"keys": pa.array([keys[kept].tobytes()]), "counts": pa.array([often[kept].tobytes()])})

    # Words with at least one in 262,144 tokens, so no more than that many, go to every task.
    heads = counts.mapInArrow(frequent, "keys binary, counts binary").collect()
    head = summed_by_key(np.frombuffer(b"".join(h["keys"] for h in heads), np.uint64),
                         np.frombuffer(b"".join(h["counts"] for h in heads), np.int64))
    head = shared(spark, head)
    partial = "bucket int, id long, n_tokens long, n_known long, base double, keys binary, owners binary, counts binary"
    empty = {name: pa.binary() for name in ("keys", "owners", "counts")}

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per document what the frequent words give; the other words packed by bucket."""
        known, often = head.value
        logs = np.log10(often + 0.5)
        for batch in batches:
            ids = batch.column("id").fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            n_tokens, n_known, base = np.ones(len(ids), np.int64), np.zeros(len(ids), np.int64), np.zeros(len(ids))
            rest = []
            for w in hashed_words(batch.column("text"), lower=True):
                size = len(w.first) - 1
                owner = np.concatenate([np.repeat(np.arange(size), np.diff(w.first)), np.arange(size)])
                keys = np.concatenate([w.hashes, np.full(size, _END)])
                at = np.minimum(np.searchsorted(known, keys), max(0, len(known) - 1))
                found = known[at] == keys if len(known) else np.zeros(len(keys), bool)
                n_tokens[w.rows] = np.diff(w.first) + 1
                n_known[w.rows] = np.bincount(owner[found], minlength=size)
                base[w.rows] = np.bincount(owner[found], logs[at[found]] if len(known) else None, size)
                rest.append((keys[~found], ids[w.rows][owner[~found]]))
            full = pa.RecordBatch.from_pydict({
                "bucket": pa.array(np.abs(ids) % buckets, pa.int32()), "id": batch.column("id"), "n_tokens": n_tokens,
                "n_known": n_known, "base": base - n_tokens * scale,
                **{name: pa.nulls(len(ids), kind) for name, kind in empty.items()}})
            yield full
            if rest:
                keys, owners = (np.concatenate(c) for c in zip(*rest))
                rows_ = packed((mix(keys) % np.uint64(buckets)).astype(np.int32), {"keys": keys, "owners": owners})
                yield pa.RecordBatch.from_arrays(
                    [rows_["bucket"], *(pa.nulls(len(rows_), full.schema.field(i).type) for i in range(1, 5)),
                     rows_["keys"], rows_["owners"], pa.nulls(len(rows_), pa.binary())], full.schema.names)

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pass finished sums on and add those of the words that needed their bucket's counts."""
        names = ["id", "n_tokens", "n_known", "base"]
        for _, rows in bucket_runs(batches):
            words, table = [], []
            for batch in rows:
                yield batch.filter(pc.is_valid(batch["n_tokens"])).select(names)
                words.append(batch.filter(pc.is_valid(batch["owners"])))
                table.append(batch.filter(pc.is_valid(batch["counts"])))
            keys, owners = unpacked(words, "keys", np.uint64), unpacked(words, "owners", np.int64)
            known, often = unpacked(table, "keys", np.uint64), unpacked(table, "counts", np.int64)
            at = np.minimum(np.searchsorted(known, keys), max(0, len(known) - 1))
            count = np.where(known[at] == keys, often[at], 0) if len(known) else np.zeros(len(keys), np.int64)
            ids, found, base = _summed(owners, (count > 0).astype(np.int64), np.log10(count + 0.5))
            yield pa.RecordBatch.from_pydict({"id": pa.array(ids, mask=ids == _NO_ID), "n_tokens": np.zeros(len(ids), np.int64),
                                              "n_known": found, "base": base})

    table = counts.selectExpr("bucket", "NULL AS id", "NULL AS n_tokens", "NULL AS n_known", "NULL AS base",
                              "keys", "NULL AS owners", "counts")
    sums = by_bucket(rows.select("id", "text").mapInArrow(scored, partial).union(table), buckets).mapInArrow(
        looked_up, "id long, n_tokens long, n_known long, base double").withColumn("score", F.lit(0.0))
    scores = tree_scores(rows, buckets).selectExpr("id", "0L", "0L", "0D", "score")
    return sums.union(scores).groupBy("id").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        F.sum("base").alias("base_score"), F.sum("score").alias("score"))


def run_score_texts(spark: SparkSession, source: str) -> DataFrame:
    """Score all documents by models learnt from those outside fold 1 of 5."""
    documents = table_scan(spark, source, "documents")
    scores = score_texts(documents, F.coalesce(fold("doc_id", 5) != 1, F.lit(False))).withColumnRenamed("id", "doc_id")
    return scores.select("doc_id", F.coalesce(fold("doc_id", 5) == 1, F.lit(False)).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
