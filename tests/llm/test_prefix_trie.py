"""The tree of shared turns against a plain walk; the conversations are made up for the test."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from loam.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string"


def plain_nodes(talks):
    """Expected rows by conversation id and its list of (role, text)."""
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(talks[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node],
                     hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def found(turns, conversations=None):
    nodes = prefix_trie.prefix_nodes(turns, conversations)
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect()


def test_nodes_match_a_plain_walk(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "ID_RANGE_BITS", 3)
    open_, reply = ("user", "good morning to you"), ("assistant", "hello")
    talks = {c: [open_, reply] for c in range(100, 160)}
    talks |= {c: [open_, reply, ("user", f"question {c % 3}"), ("assistant", "a b c")] for c in range(0, 30)}
    talks |= {-5: [open_], 7000: [("userg", "ood morning to you")], 7001: [("", "")], 7002: [("system", "x y")] * 9, 7003: []}
    blank = lambda x: x or None
    rows = [(c, i or None, blank(role), blank(text), "extra") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "of no conversation", "extra")], SCHEMA).repartition(4)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    assert sorted(map(tuple, found(turns, ids)), key=repr) == sorted(plain_nodes(talks), key=repr)


def test_repeated_turns_and_no_conversations(spark):
    rows = [(1, 0, "user", "a", ""), (1, 0, "user", "a", ""), (2, 0, "user", "a", "")]
    talks = {1: [("user", "a")] * 2, 2: [("user", "a")]}
    assert sorted(map(tuple, found(spark.createDataFrame(rows, SCHEMA))), key=repr) == sorted(plain_nodes(talks), key=repr)
    assert found(spark.createDataFrame([], SCHEMA)) == []
