import hashlib
import random
from collections import defaultdict

import pytest

from sitetally.llm import prefix_trie


def _expected(conversations):
    """Rows of the trie, from {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    rows = []
    for path, convs in members.items():
        inside = [p for p in members if p[: len(path)] == path]
        leaves = [p for p in inside if not any(q[:-1] == p for q in inside if q)]
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(path))))
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in inside if p)
        rows.append(
            (
                min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), sum(q[:-1] == path for q in members if q),
                len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return sorted(rows, key=repr)


@pytest.mark.parametrize("container_turns", [3, 40, 100_000])
def test_equals_brute_force_for_any_container_size(spark, container_turns):
    r = random.Random(8)
    conversations = {c: [(r.choice(["user", ""]), r.choice(["", "a b", "a  b c"])) for _ in range(r.randint(0, 5))] for c in range(120)}
    # Copies, and a long opening that many conversations share.
    conversations |= {c: [("user", "x y")] * 3 for c in range(200, 230)}
    conversations |= {c: [("system", f"rule {i}") for i in range(12)] + [("user", str(c % 7))] for c in range(300, 330)}
    rows = [(c, t, role, text, "x", 1) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    r.shuffle(rows)
    # Null roles, texts and turn numbers, and columns that are named like those of the result.
    rows = [(c, t or None, role or None, text or None, *more) for c, t, role, text, *more in rows] + [(None, 1, "user", "x", "x", 1)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, depth string, path int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_trie.prefix_trie(turns, ids, container_turns)
    assert sorted(map(tuple, got.collect()), key=repr) == _expected(conversations)


def test_one_very_long_conversation_and_no_conversations(spark):
    turns = spark.range(5000).selectExpr("7L conv_id", "id turn", "'user' role", "'two words' text")
    got = prefix_trie.prefix_trie(turns, container_turns=100).orderBy("depth").collect()
    assert [(x.depth, x.n_convs, x.n_children, x.saved_tokens) for x in got] == [(d, 1, int(d < 5000), 0) for d in range(5001)]
    assert prefix_trie.prefix_trie(turns.limit(0)).isEmpty()
