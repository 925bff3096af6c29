"""The conversation prefix tree against sets of all prefixes."""

import hashlib
import random
from collections import defaultdict

import pytest

from ridgeline.llm import conversation_trie as trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, part int, key string, open string, depth int"


def brute(conversations):
    members = defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    below, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for prefix, held in members.items():
        if prefix:
            below[prefix[:-1]] += 1
    for prefix, held in members.items():
        for d in range(len(prefix) + 1):
            leaves[prefix[:d]] += not below[prefix]
            saved[prefix[:d]] += (len(held) - 1) * len(prefix[-1][1]) if prefix else 0
    out = []
    for prefix, held in members.items():
        ends = ",".join(str(c) for c in held if len(conversations[c]) == len(prefix))
        parent = members[prefix[:-1]][0] if prefix else None
        out.append((held[0], len(prefix), parent, len(held), below[prefix], leaves[prefix], saved[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def conversations():
    """Made-up chats: one that very many repeat, common openings, prefixes of others, null and empty turns, one without turns."""
    rng = random.Random(6)
    common = (("user", "hello"), ("assistant", "Hi! Was gibt's? ü"), ("user", ""))
    out = {i: common for i in range(0, 300, 3)}
    for i in range(1, 300, 3):
        start = common[: rng.randint(0, 3)]
        out[i] = start + tuple((rng.choice(["user", ""]), rng.choice(["a", "b", "cc", "", "user"])) for _ in range(rng.randint(1, 5)))
    out[2000] = tuple(("user", str(i % 7)) for i in range(300))
    out[2001] = out[2000][:150]
    out[5] = out[8] = ()
    return out


@pytest.fixture(scope="module")
def turns(spark, conversations):
    rows = [(c, i - 1 if i else None, r or None, t or None, 1, "k", "o", 2) for c, own in conversations.items() for i, (r, t) in enumerate(own)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame([*rows, (None, 1, "user", "without a conversation", 1, "k", "o", 2)], SCHEMA)


@pytest.mark.parametrize("tree_turns", [10**6, 40])
def test_nodes_equal_all_prefixes(spark, conversations, turns, tree_turns):
    ids = spark.createDataFrame([(5,), (8,), (5,), (2000,), (None,)], "conv_id bigint")
    found = trie.prefix_nodes(turns, ids, tree_turns)
    assert sorted(map(tuple, found.collect()), key=str) == brute(conversations)


def test_conversations_without_turns_and_none(spark, turns):
    none = turns.limit(0)
    assert trie.prefix_nodes(none).count() == 0
    found = trie.prefix_nodes(none, spark.createDataFrame([(3,), (12,)], "conv_id bigint"))
    assert list(map(tuple, found.collect())) == brute({3: (), 12: ()})


def test_tree_grows_through_all_layouts():
    rng = random.Random(2)
    tree, keys = trie.RadixTree(), set()
    for i in range(6000):
        key = bytes(rng.randrange(256 if rng.random() < 0.9 else 3) for _ in range(2)) + b"\x00" * 14
        keys.add(key * rng.randint(1, 2))
    for i, key in enumerate(sorted(keys)):
        tree.add(key, i)
    layouts, waiting = set(), [tree.root]
    while waiting:
        node = waiting.pop()
        layouts.add(node.branches.size)
        waiting += [below for _, below in node.branches.items()]
    assert layouts == {4, 16, 48, 256}
    assert sorted(i for _, _, ends in tree.turn_nodes() for i in ends) == list(range(len(keys)))
    prefixes = {key[: d * 16] for key in keys for d in range(len(key) // 16 + 1)}
    assert len(list(tree.turn_nodes())) == len(prefixes)
