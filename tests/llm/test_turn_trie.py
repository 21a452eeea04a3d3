"""The conversation trie against a dictionary of all prefixes, on made-up chats."""

import hashlib
import random
from collections import defaultdict

import pytest

from corpusmill.llm.turn_trie import prefix_trie

COLUMNS = "conv_id long, turn int, role string, text string, path string, ids string"
NAMES = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def every_prefix(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))
    rows = []
    for path, convs in members.items():
        under = [p for p in members if p[:len(path)] == path]
        ends = sorted(c for c in convs if len(conversations[c]) == len(path))
        rows.append((
            min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), len(children[path]), sum(not children[p] for p in under),
            sum((len(members[p]) - 1) * len(p[-1][1]) for p in under if p), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up_chats() -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(4)
    chats = {k: [(rng.choice(["user", "assistant"]), rng.choice(["", "hi", "ünï 😀", "well"])) for _ in range(rng.randint(0, 6))] for k in range(-40, 160)}
    long = [("user", f"step {k}") for k in range(9)]  # many leave one long way, one after the other
    chats |= {1000 + k: long[:k] + [("user", "stop")] * (k % 3) for k in range(10)}
    return chats | {5000 + k: long[:7] for k in range(3000)}  # and thousands are the same


@pytest.mark.parametrize("container_turns", [40, 10**9])
def test_nodes_are_all_distinct_prefixes(spark, container_turns):
    chats = made_up_chats()
    rows = [(c, k if k else None, role, text, "other", "other") for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, COLUMNS), ids, container_turns)
    assert got.columns == NAMES
    assert sorted(map(tuple, got.collect()), key=str) == every_prefix(chats)


def test_odd_rows(spark):
    rows = [(1, 0, None, None), (1, 0, None, None), (2, 0, "", ""), (None, 0, "user", "lost"), (3, None, "b", "x"), (3, None, "a", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {(r.conv_id, r.depth): r.n_convs for r in prefix_trie(turns).collect()}
    assert got == {(1, 0): 3, (1, 1): 2, (1, 2): 1, (3, 1): 1, (3, 2): 1}
    assert prefix_trie(turns.limit(0)).count() == 0
