"""The tree of common beginnings against a plain dictionary of beginnings, on made-up chats."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from cartflow.llm.parentheses import Parentheses
from cartflow.llm.trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def made_up_chats():
    rng = np.random.default_rng(5)
    chats = {c: [("user" if i % 2 == 0 else "assistant", "abé"[: rng.integers(0, 3)]) for i in range(rng.integers(1, 6))] for c in range(80)}
    chats |= {c: [("user", "same"), ("assistant", "same")] for c in range(200, 260)}  # one chat, many copies
    chats[300] = [("user", "long")] * 300
    chats[301] = [("user", "long")] * 299
    return chats


def expected(chats):
    members, children, sums, out = defaultdict(list), defaultdict(list), {}, set()
    for conv_id, turns in chats.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        below = [sums[x] for x in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        sums[node] = (sum(x for x, _ in below) or 1, sum(x for _, x in below) + own)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(chats[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.add((min(members[node]), len(node), parent, len(members[node]), len(children[node]), *sums[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("shard_turns", [1, 40, 1_000_000])
def test_nodes_match_plain_dictionary(spark, shard_turns):
    chats = made_up_chats() | {1000: [], 1001: []}
    rows = [(c, None if i == 0 else 2 * i, r, t, 0) for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    rows.append((None, 1, "user", "belongs to nobody", 0))
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows[::-1], SCHEMA), ids, shard_turns).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == expected(chats)


def test_null_is_empty_and_repeated_rows_are_turns(spark):
    rows = [(1, 0, None, "x", 0), (1, 0, None, "x", 0), (2, 0, "", "x", 0), (2, 1, "", None, 0)]
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert set(map(tuple, got)) == expected({1: [("", "x")] * 2, 2: [("", "x"), ("", "")]})


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("nodes", [1, 40, 3000])
def test_closing_parentheses_match_a_stack(nodes):
    rng, opens, depth = np.random.default_rng(nodes), [True], 1
    while len(opens) < 2 * nodes:
        left = 2 * nodes - len(opens)
        step = depth < left and (depth == 1 or rng.random() < 0.6)
        opens.append(step)
        depth += 1 if step else -1
    stack, expected_close = [], {}
    for at, step in enumerate(opens):
        if step:
            stack.append(at)
        else:
            expected_close[stack.pop()] = at
    at = np.array(sorted(expected_close))
    assert Parentheses(np.array(opens)).find_close(at).tolist() == [expected_close[x] for x in at.tolist()]
