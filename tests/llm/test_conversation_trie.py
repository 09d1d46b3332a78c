from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from verdure.llm.conversation_trie import RadixTree, WIDTH, conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, key string"


def _plain(sequences):
    """All nodes, from a table of every opening."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, own in sequences.items():
        ends[tuple(own)].append(conv)
        for depth in range(len(own) + 1):
            members[tuple(own[:depth])].append(conv)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, own in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += path not in children
            saved[path[:depth]] += (len(own) - 1) * len(path[-1][1]) if path else 0
    return sorted(
        (min(own), len(path), min(members[path[:-1]]) if path else -1, len(own), children[path], leaves[path], saved[path],
         hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest())
        for path, own in members.items()
    )


def _found(nodes):
    return sorted(tuple(-1 if v is None else v for v in r) for r in nodes.collect())


def test_nodes_equal_a_table_of_all_openings(spark):
    rng = random.Random(6)
    # made up for the test: most conversations share openings, many are copies, and one is long
    sequences = {i: [(rng.choice("ua"), rng.choice(["", "é🙂", "hello"]) + str(rng.randint(0, 2))) for _ in range(rng.randint(1, 5))] for i in range(-3, 900)}
    sequences |= {i: [("u", "copy"), ("a", "of one")] for i in range(2000, 3500)} | {5000: [("u", str(i)) for i in range(700)]}
    rows = [(c, i, *turn, "x") for c, own in sequences.items() for i, turn in enumerate(own)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "u", "lost", "x")], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(7000,), (7001,), (5,), (None,)], "conv_id long")
    assert _found(conversation_trie(turns, ids)) == _plain(sequences | {7000: [], 7001: []})


def test_null_turns_come_first_and_null_texts_are_empty(spark):
    rows = [(1, 0, "u", "b", None), (1, None, None, None, None), (2, 3, "", "", None), (2, 9, "u", "b", None)]
    nodes = conversation_trie(spark.createDataFrame(rows, SCHEMA))
    assert _found(nodes) == _plain({1: [("", ""), ("u", "b")], 2: [("", ""), ("u", "b")]})
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_tree_nodes_grow_through_all_layouts():
    tree, rng = RadixTree(), random.Random(7)
    keys = [bytes([b]) + rng.randbytes(WIDTH - 1) for b in rng.sample(range(256), 256)]
    for place, key in enumerate(keys):
        tree.insert(key, place, place)
        sizes = tree.root.children.size
        assert sizes == next(s for s in (4, 16, 48, 256) if s > place)
        assert [n.key for n in tree.root.children] == sorted(keys[: place + 1])
    assert len(list(tree.nodes())) == 257
