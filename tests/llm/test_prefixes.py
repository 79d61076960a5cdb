import hashlib
import random
from collections import defaultdict

import pytest

from revcycle.llm import prefixes
from revcycle.llm.prefixes import add_end_digests, prefix_tree, turn_sequences


def plain_tree(conversations):
    """Every node by walking each conversation turn by turn."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    name = {node: min(convs) for node, convs in members.items()}
    rows = set()
    for node, convs in members.items():
        below = [other for other in members if other[:len(node)] == node]
        leaves = [n for n in below if not any(len(o) == len(n) + 1 and o[:-1] == n for o in members)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        rows.add((name[node], len(node), name[node[:-1]] if node else None, len(convs),
                  sum(len(o) == len(node) + 1 for o in below), len(leaves), saved, tuple(ends)))
    return rows


@pytest.mark.parametrize("cells,ranges", [(1 << 20, 1_000_000), (8, 20)])
def test_tree_equals_plain_walk(spark, monkeypatch, cells, ranges):
    monkeypatch.setattr(prefixes, "TURNS_PER_RANGE", ranges)
    monkeypatch.setattr(prefixes, "BLOCK_CELLS", cells)
    draw = random.Random(3)
    # made-up turns; one long conversation, one very common one and several that others continue
    conversations = {c: [(draw.choice("ab"), draw.choice(["x", "yé", "zzz"])) for _ in range(draw.randrange(5))]
                     for c in range(60)}
    conversations |= {c: [("a", "x"), ("b", "zzz")] for c in range(100, 140)} | {7: [("a", "yé")] * 30}
    rows = [(c, t, r, x) for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    sequences = turn_sequences(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    empty = spark.createDataFrame([(c, []) for c, turns in conversations.items() if not turns], sequences.schema)
    tree, ends = prefix_tree(sequences.unionByName(empty))
    listed = defaultdict(list)
    for row in ends.orderBy("part").collect():
        listed[row.conv_id, row.depth] += row.members
    found = [(*row, tuple(listed[row.conv_id, row.depth])) for row in tree.collect()]
    expected = plain_tree(conversations)
    assert len(found) == len(expected) and set(found) == expected


def test_odd_turns(spark):
    rows = [(1, None, "u", "b"), (1, 0, None, None), (1, 0, None, None), (2, 0, "u", "b"), (None, 0, "u", "x"),
            (2, 1, "", ""), (2, 1, "", "")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").selectExpr("*", "'x' AS id", "1 AS part")
    nodes = sorted(map(tuple, add_end_digests(*prefix_tree(turn_sequences(turns))).collect()))
    assert [n[:5] for n in nodes] == [(1, 0, None, 2, 1), (1, 1, 1, 2, 1), (1, 2, 1, 2, 1), (1, 3, 1, 2, 0)]
    assert [n[7] for n in nodes] == [hashlib.sha256(x).hexdigest() for x in (b"", b"", b"", b"1,2")]


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert add_end_digests(*prefix_tree(turn_sequences(turns))).count() == 0
