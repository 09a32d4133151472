"""Grouping of words that differ by one letter."""

import random
import re
from collections import Counter

from pedalwise.llm.spelling import count_words, spelling_variants


def edits(word: str, letters: str) -> set[str]:
    """All words at a distance of exactly one inserted, deleted or replaced letter."""
    places = range(len(word) + 1)
    return ({word[:i] + word[i + 1:] for i in places} | {word[:i] + c + word[i + 1:] for i in places for c in letters}
            | {word[:i] + c + word[i:] for i in places for c in letters}) - {word}


def brute_force(counts: dict[str, int], times: int) -> dict[str, tuple]:
    letters = "".join(sorted(set("".join(counts))))
    near = {w: [o for o in edits(w, letters) if o in counts] for w in counts}
    best = {w: min(others, key=lambda o: (-counts[o], o)) for w, others in near.items() if others}
    form = {w: o for w, o in best.items() if counts[o] >= times * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word
    return {w: (form.get(w), root(w), counts[w], len(near[w]), counts.get(form.get(w))) for w in counts}


def test_variants_equal_a_full_comparison(spark):
    source = random.Random(4)
    parts = ["ab", "ba", "aa", "bé", "c", "ab"]
    words = {"".join(source.choices(parts, k=source.randrange(1, 6))) for _ in range(1500)}
    words |= {"a" * i for i in range(1, 12)} | {"x" * 40, "x" * 39, "x" * 20 + "y" + "x" * 19}
    counts = {w: source.choice([5, 6, 30, 200, 1000]) for w in words}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    expected = brute_force(counts, 5)
    for longest_list in (2, 64):
        result = spelling_variants(table, longest_list=longest_list).collect()
        assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in result} == expected
        assert len(result) == len(expected)
    assert spelling_variants(table.limit(0)).count() == 0


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Straße straße STRAßE, l'été\x00ETE", None, "", "été", "É " * 3, "ab-cd ÷× abé漢bc", "word " * 100_000, "abc", "def"]
    expected = Counter(run.encode().lower().decode() for t in texts if t for run in re.findall("[A-Za-zÀ-ÿ]+", t))
    table = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    result = count_words(table, least_length=1, least_count=1).collect()
    assert {r.word: r.n for r in result} == expected
    assert {r.word for r in count_words(table, least_length=3, least_count=3).collect()} == {"word", "straße"}
    assert count_words(table.limit(0)).count() == 0
