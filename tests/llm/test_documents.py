"""Operators on documents against plain Python versions of what they compute."""

import collections
import functools
import hashlib
import itertools
import math
import os
import random
import zlib
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pedalwise.llm import language_model, packing, quality
from pedalwise.llm.decontamination import benchmark_matches, edit_distance_within
from pedalwise.llm.exchange import stored, temporary_tables
from pedalwise.llm.near_duplicates import near_duplicate_components
from pedalwise.llm.substrings import remove_repeated_passages
from pedalwise.sources.tables import table_scan
from tests.conftest import sf_dir
from tests.llm.texts import documents, sentence

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def words(text):
    return (text or "").encode().split()


def test_repeated_passages_match_a_search_of_all_windows(spark):
    table, rows = documents(spark)
    first, size = {}, 20
    known = sorted((i, words(t)) for i, t in rows if i is not None)
    for i, w in known:
        for at in range(len(w) - size + 1):
            first.setdefault(tuple(w[at:at + size]), (i, at))
    expected = {}
    for i, w in known:
        gone = {at + j for at in range(len(w) - size + 1) if first[tuple(w[at:at + size])] != (i, at) for j in range(size)}
        kept = [x for at, x in enumerate(w) if at not in gone]
        expected[i] = (len(w), len(gone), hashlib.sha256(b" ".join(kept)).hexdigest(), b" ".join(kept))
    result = {r.doc_id: r for r in remove_repeated_passages(table).collect()}
    assert len(result) == len(rows) and result[None].text == "no id here"
    assert {i: (r.n_words, r.n_removed, r.kept_sha256, b" ".join(words(r.text)))
            for i, r in result.items() if i is not None} == expected
    assert expected[31][1] == 300 and result[40].text is None and result[1].text == dict(rows)[1]
    assert result[33].text.startswith("Before  it\n") and result[33].score == "mine"


def test_passages_of_a_repeated_row_stay(spark):
    """A row that comes twice is one document; another text of its id is not, and loses only what it repeats."""
    once, other, own = (" ".join(sentence(seed, 40)) for seed in (11, 12, 13))
    rows = [(1, once), (1, once), (2, other + " " + once), (3, own), (3, own + " " + other)]
    for parts in (1, 5):
        table = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
        result = sorted((r.doc_id, r.n_words, r.n_removed) for r in remove_repeated_passages(table).collect())
        assert result[:3] == [(1, 40, 0), (1, 40, 0), (2, 80, 40)]
        assert sorted(n_words - n_removed for _, n_words, n_removed in result[3:]) == [0, 40]


def near_duplicate_groups(rows):
    """Shingle count and group of every document with an id, from a comparison of all pairs."""
    sets = {}
    for i, t in rows:
        w = [x.translate(LOWER) for x in words(t)]
        sets[i] = {tuple(w[at:at + 5]) for at in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets if i is not None}
    for a in sorted(group):
        for b in sorted(group):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), g, g == i) for i, g in group.items()}


def test_near_duplicates_match_all_pairs(spark):
    table, rows = documents(spark)
    result = {r.id: r for r in near_duplicate_components(table).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in result.items() if i is not None} == near_duplicate_groups(rows)
    assert result[None].kept and result[None].component_id is None and result[32].component_id == 30


def test_near_duplicates_in_a_large_group_of_changed_copies(spark):
    """Copies of one text, some too different from most others and linked only through a few of them."""
    source, texts = random.Random(5), [sentence(3, 110)]
    for i in range(250):
        copy = list(source.choice(texts) if i % 5 == 0 else texts[0])
        for _ in range(source.randint(1, 7)):
            copy[source.randrange(len(copy))] = f"changed{source.randrange(30)}"
        texts.append(copy[:source.choice([110, 110, 95])])
    rows = [(1000 - i, " ".join(t)) for i, t in enumerate(texts)]
    result = near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = near_duplicate_groups(rows)
    assert 20 < len({g for _, g, _ in expected.values()}) < 200
    assert {r.id: (r.n_shingles, r.component_id, r.kept) for r in result} == expected


def test_temporary_tables_end_with_their_block(spark):
    with temporary_tables(spark) as store:
        table = store(spark.range(3))
        files = table.inputFiles()
        kept = stored(table.where("id > 0"))
    assert files and not any(Path(urlparse(f).path).exists() for f in files)
    assert sorted(r.id for r in kept.collect()) == [1, 2]


def test_packing_restores_every_token(spark):
    table, rows = documents(spark)
    tokenizer = Tokenizer.from_file(packing.tokenizer_file())
    result = packing.pack_documents(table, packing.tokenizer_file(), length=64).collect()
    expected = collections.Counter()
    for i, t in rows:
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [0]
        for at in range(0, len(ids), 64):
            part = np.array(ids[at:at + 64], "<u4").tobytes()
            expected[i, at // 64, at, len(part) // 4, zlib.crc32(part)] += 1
    assert collections.Counter((r.id, r.piece, r.start, r.length, r.ids_crc32) for r in result) == expected
    sequences = collections.defaultdict(list)
    for r in result:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.05 * sum(r.length for r in result) / 64 + 1


@pytest.mark.parametrize("seed", range(20))
def test_packing_plan_is_best_fit_decreasing(seed):
    source = np.random.default_rng(seed)
    length = int(source.integers(5, 40))
    sizes = source.integers(1, length + 1, source.integers(0, 200)).tolist()
    room = []
    for size in sorted(sizes, reverse=True):
        fitting = [r for r in room if r >= size]
        if fitting:
            room.remove(min(fitting))
        room.append((min(fitting) if fitting else length) - size)
    filled = collections.Counter()
    for size, first, last, fill, sequence, offset in packing.plan_packing(collections.Counter(sizes), length):
        for nth in range(last - first + 1):
            filled[sequence + nth // fill] += size
    assert sorted(length - f for f in filled.values()) == sorted(room)


def test_benchmark_items_with_few_edits_are_found(spark):
    item = " ".join(sentence(5, 20))
    edited = item.replace("a", "", 2).upper()
    rows = [(1, "x " + item + " y"), (2, "some\n" + edited.replace(" ", "  ")), (3, " ".join(sentence(6, 50))), (4, None), (5, ""),
            (6, item[:len(item) // 2]), (None, item),
            (7, "a SHORT, b"), (8, "shorts or ashort")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(9, item), (8, None), (7, "short"), (9, item)], "item_id long, text string")
    found = {(r.id, r.item_id): r.distance for r in benchmark_matches(table, items).collect()}
    assert found == {(1, 9): 0, (2, 9): 2, (None, 9): 0, (7, 7): 0}
    assert benchmark_matches(table, items.limit(0)).count() == 0


def test_edit_distance_matches_the_full_table():
    source = np.random.default_rng(1)
    for _ in range(200):
        pattern, text = ("".join(source.choice(list("abc"), n)) for n in source.integers(1, 15, 2))
        row = [0] * (len(text) + 1)
        for i, c in enumerate(pattern, 1):
            new = [i]
            for j, x in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != x)))
            row = new
        assert edit_distance_within(pattern, text)[0] == min(row)


def test_baseline_scores_match_plain_counts(spark):
    table, rows = documents(spark)
    rows = [(i, [w.translate(LOWER) for w in words(t)] + [b"\n"]) for i, t in rows if i is not None]
    counts = collections.Counter(w for i, ws in rows if i % 3 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    result = {r.id: r for r in language_model.score_texts(table, F.coalesce(F.col("doc_id") % 3 != 0, F.lit(False))).collect()}
    for i, ws in rows:
        expected = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in ws)
        assert (result[i].n_tokens, result[i].n_known, result[i].train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert result[i].base_score == pytest.approx(expected) and result[i].score < 0


def test_tree_gives_probabilities_that_add_up_to_one():
    start = np.uint64(int.from_bytes(b"\n\n\nab\0", "big"))
    every = start + np.arange(256, dtype=np.uint64)
    seen, often = np.unique(language_model._contexts([b"a b ab", b"abba", b""])[0], return_counts=True)
    grams, counts = language_model.summed_by_key(np.concatenate([seen, every]), np.concatenate([often, np.zeros(256, int)]))
    chances, ends = language_model.grow_branches(grams, counts)
    scores = language_model.log10_chances(grams, chances, language_model.grow_top(*ends))
    assert (10 ** scores[np.isin(grams, every)]).sum() == pytest.approx(1)


def plain_tree_scores(training, texts):
    """Context-tree weighting with dictionaries, over the counts of whole 6-byte strings."""
    def strings(text):
        data = b"\n" * 5 + b" ".join(w.translate(LOWER) for w in words(text)) + b"\n"
        return [data[i:i + 6] for i in range(len(data) - 5)]

    nodes = collections.defaultdict(lambda: [0, 0])
    for gram, often in collections.Counter(g for t in training for g in strings(t)).items():
        for bit, size in itertools.product(range(8), range(6)):
            nodes[gram[5 - size:5], bit, gram[5] >> 8 - bit][gram[5] >> 7 - bit & 1] += often
    below, weight = collections.defaultdict(float), {}
    for context, *choice in sorted(nodes, key=lambda n: -len(n[0])):
        zeros, ones = nodes[context, *choice]
        own = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
        longer = below[context, *choice] if len(context) < 5 else own
        weight[context, *choice] = 1 / (1 + math.exp(min(60, max(-60, longer - own))))
        if context:
            below[context[1:], *choice] += np.logaddexp(own, longer) - math.log(2) if len(context) < 5 else own

    @functools.cache
    def score(gram):
        total = 0
        for bit in range(8):
            one = None
            for size in range(5, -1, -1):
                node = gram[5 - size:5], bit, gram[5] >> 8 - bit
                if node in weight:
                    here = (nodes[node][1] + 0.5) / (sum(nodes[node]) + 1)
                    one = here if one is None else weight[node] * here + (1 - weight[node]) * one
            one = 0.5 if one is None else one
            total += math.log10(one if gram[5] >> 7 - bit & 1 else 1 - one)
        return total

    return [sum(map(score, strings(t))) for t in texts]


def test_tree_scores_count_rare_contexts_of_a_large_corpus(spark):
    """Contexts seen once matter however much other text there is."""
    table, rows = documents(spark)
    rows = [r for r in rows if r[0] is not None] + [(1000 + i, "ba ke li " * 50_000) for i in range(3)]
    learn = F.col("doc_id") % 3 != 0
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    result = {r.id: r.score for r in language_model.score_texts(table, learn).collect()}
    expected = plain_tree_scores([t for i, t in rows if i % 3], [t for _, t in rows])
    assert [result[i] for i, _ in rows] == pytest.approx(expected, rel=1e-4)


def test_language_model_beats_the_baseline_on_held_out_text(spark):
    scores = language_model.run_score_texts(spark, sf_dir("sf0.1")).where("held_out")
    assert scores.where("score > base_score").count() > 0.75 * scores.count()


def test_quality_on_held_out_labels(spark):
    source = sf_dir("sf0.1")
    scored = quality.run_score_quality(spark, source).where("held_out").join(table_scan(spark, source, "labels"), "doc_id")
    right = scored.where("predicted = quality").count() / scored.count()
    assert right > 0.95


def test_quality_of_odd_documents_and_without_labels(spark):
    table, rows = documents(spark)
    labels = spark.createDataFrame([(i, i % 2) for i in range(12)] + [(99, 1), (30, None), (31, 7)], "doc_id long, quality int")
    scored = quality.score_quality(table, quality.train_quality(table, labels)).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    untaught = quality.score_quality(table, quality.train_quality(table, labels.limit(0)))
    assert {r.score for r in untaught.collect()} == {0.5}


def test_empty_tables(spark):
    empty = documents(spark)[0].limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert remove_repeated_passages(empty).count() == 0
    assert near_duplicate_components(empty).count() == 0
    assert packing.pack_documents(empty, packing.tokenizer_file()).count() == 0
    assert language_model.score_texts(empty, F.lit(True)).count() == 0
    assert quality.score_quality(empty, quality.train_quality(empty, labels)).count() == 0
    assert benchmark_matches(empty, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_tokenizer_path_comes_from_the_environment():
    assert os.path.dirname(packing.tokenizer_file()) == os.environ["TOKENIZER_DIR"].rstrip("/")
