"""The trie of conversations against a plain count of all their beginnings."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from holdwise.llm.conversation_trie import ZFastTrie, conversation_trie, fattest

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaves, saves, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saves[node] = sum(saves[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join(str(i) for i in sorted(members[node]) if len(conversations[i]) == len(node))
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]), leaves[node],
                     saves[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up_conversations(n: int, seed: int) -> dict[int, list[tuple[str, str]]]:
    """Invented chat turns: long common beginnings, many copies, conversations inside others and one without turns."""
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", "bot", ""]), rng.choice(["hi", "é漢", "", "yes\n", "no"]))
    common = [turn() for _ in range(40)]
    talks = {i: common[: rng.randint(0, 40)] + [turn() for _ in range(rng.randint(0, 3))] for i in range(n)}
    return talks | {i: common[:7] for i in range(5000, 5000 + n)} | {9: [], 9000: [("user", "hi")] * 300}


def test_fattest_number():
    for low in range(40):
        for high in range(low + 1, 41):
            assert fattest(low, high) == max(range(low + 1, high + 1), key=lambda n: n & -n)


def test_search_finds_where_sequences_leave():
    rng = random.Random(2)
    for _ in range(200):
        sequences = list({tuple(rng.choices("ab", k=rng.randint(0, 20))) for _ in range(30)})
        keyed = [[bytes(16)] + ["".join(s[:d]).encode() for d in range(1, len(s) + 1)] for s in sequences]
        trie, known = ZFastTrie(), {bytes(16)}
        for start in range(0, len(keyed), 7):
            for keys in keyed:
                assert trie.exit(keys)[1] == max(d for d, key in enumerate(keys) if key in known)
            trie.add([(keys, [0] * len(keys), 1, 0) for keys in keyed[start : start + 7]])
            known |= {key for keys in keyed[start : start + 7] for key in keys}
        assert sorted(row[0] for row in trie.expand(keyed[0], keyed[0])) == sorted(known)


@pytest.mark.parametrize("turns_per_task", [40, 200_000])
def test_nodes_equal_a_plain_count(spark, turns_per_task):
    conversations = made_up_conversations(60, 4)
    rows = [(i, t if t else None, r or None, x or None, 5) for i, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int").repartition(5)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    found = conversation_trie(turns, ids, turns_per_task=turns_per_task).select(COLUMNS).collect()
    assert sorted(map(tuple, found), key=str) == expected(conversations)


def test_no_conversations_and_repeated_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hi"), (1, 0, "user", "hi"), (None, None, None, None)], "conv_id long, turn int, role string, text string")
    assert conversation_trie(turns.limit(0)).collect() == []
    found = {(r.depth, r.conv_id): (r.n_convs, r.n_leaves) for r in conversation_trie(turns).collect()}
    assert found == {(0, 1): (2, 2), (1, 1): (1, 1), (2, 1): (1, 1), (1, None): (1, 1)}
