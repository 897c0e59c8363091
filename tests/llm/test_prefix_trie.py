import hashlib
import random

import numpy as np
import pytest

from tokenferry.llm import prefix_trie as trie


def expected(conversations):
    """Every opening of ``{id: [(role, text), ...]}``, by counting members one by one."""
    nodes = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    rows = set()
    for node, members in nodes.items():
        below = [n for n in nodes if n[: len(node)] == node]
        ends = sorted(c for c in members if len(conversations[c]) == len(node))
        rows.add(
            (
                min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members),
                sum(len(n) == len(node) + 1 for n in below),
                sum(not any(m[:-1] == n and m for m in below) for n in below),
                sum((len(nodes[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
            )
        )
    return rows


def test_find_close():
    signs = np.array([1] * 200 + [-1] * 150 + [1, -1] * 700 + [-1] * 50)
    stack, close = [], {}
    for i, s in enumerate(signs.tolist()):
        if s > 0:
            stack.append(i)
        else:
            close[stack.pop()] = i
    opens = np.flatnonzero(signs > 0)
    assert trie.find_close(np.cumsum(signs, dtype=np.int32), opens).tolist() == [close[i] for i in opens.tolist()]


@pytest.mark.parametrize("block_turns", [1 << 17, 6])
def test_openings(spark, block_turns):
    """Made-up turns; with small blocks, most openings go on over several of them."""
    rng = random.Random(3)
    turns = [("user", "hi"), ("user", "é漢"), ("assistant", ""), ("", "x" * 40)]
    conversations = {c: [rng.choice(turns) for _ in range(rng.randrange(6))] for c in rng.sample(range(-50, 400), 60)}
    conversations |= {c: [turns[0], turns[1]] for c in range(500, 540)} | {1000: [turns[3]] * 60}
    rows = [(c, i or None, r or None, t or None, "x", 1) for c, ts in conversations.items() for i, (r, t) in enumerate(ts)]
    frame = spark.createDataFrame(rows + [(None, 0, "user", "no conversation", "x", 1)], "conv_id long, turn long, role string, text string, key string, `a.b` int")
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    got = [tuple(r) for r in trie.prefix_trie(frame, ids, block_turns=block_turns).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(conversations)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert trie.prefix_trie(empty).count() == 0
    assert [r["n_convs"] for r in trie.prefix_trie(empty, spark.createDataFrame([(7,), (9,)], "conv_id long")).collect()] == [2]
