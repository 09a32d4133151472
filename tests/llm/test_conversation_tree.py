"""The tree of common beginnings of dialogues."""

import hashlib
import random
from collections import defaultdict

from pedalwise.llm.conversation_tree import conversation_tree


def brute_force(dialogues: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv, turns in dialogues.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
    ends = {n: ",".join(str(c) for c in sorted(m) if tuple(dialogues[c]) == n) for n, m in members.items()}
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n],
                   hashlib.sha256(ends[n].encode()).hexdigest()) for n, m in members.items())


def ordered(rows):
    return sorted(tuple(r) for r in rows)


def test_tree_equals_a_plain_one(spark):
    # Chat turns made up for this test.
    source = random.Random(8)
    turns = [("user", "hello there"), ("user", "hi"), ("assistant", "yes"), ("", ""), ("user", "one two  three")]
    dialogues = {i: source.choices(turns, k=source.randrange(7)) for i in range(300)}
    dialogues |= {400 + i: [turns[0]] * 30 + source.choices(turns, k=2) for i in range(60)} | {500: [turns[1]] * 200, 501: [turns[1]] * 150}
    rows = [(conv, at, role or None, text or None, "mine") for conv, ts in dialogues.items() for at, (role, text) in enumerate(ts)]
    source.shuffle(rows)
    table = spark.createDataFrame(rows + [(None, 0, "user", "lost", "")], "conv_id long, turn long, role string, text string, key string")
    ids = spark.createDataFrame([(i,) for i in dialogues], "conv_id long")
    expected = brute_force(dialogues)
    for least_crowd in (3, 1000):
        assert ordered(conversation_tree(table, ids, least_crowd=least_crowd).collect()) == expected
    assert conversation_tree(table.limit(0)).count() == 0
    alone = conversation_tree(table.limit(0), ids.limit(1)).collect()
    assert [(r.depth, r.n_convs, r.n_leaves, r.n_children) for r in alone] == [(0, 1, 1, 0)]


def test_turns_without_a_number_come_first(spark):
    # Chat turns made up for this test.
    rows = [(1, 0, "user", "b"), (1, None, "user", "a"), (2, 0, "user", "a"), (2, 5, "user", "b")]
    result = conversation_tree(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert [(r.depth, r.n_convs) for r in result.orderBy("depth").collect()] == [(0, 2), (1, 2), (2, 2)]
