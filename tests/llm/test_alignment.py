"""Token alignment against a plain walk over both token lists; the texts are made up for the test."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from loam.llm import alignment
from loam.llm.packing import read_encoder
from loam.llm.token_counts import read_ranks

TEXTS = [
    None, "", " ", "one two three", "one two three", "Unbelievable!! tokenisation, naïve café", "日本語のテキスト and 𝔘𝔫𝔦𝔠𝔬𝔡𝔢",
    "a<|endoftext|>b </s> <0x41>", "white \t\n  space   runs" + " " * 40, "▁ is changed by one side", "no\x00null", "ab" * 3000, "two  spaces \n and\n lines ", " leading", "a\x1c b\xa0 c",
    " ".join(f"word{i % 70} and" for i in range(4000)),
]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")


def groups(text, paths):
    """Groups of token ids by a step-by-step walk; none if a tokenizer changes the text."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    known = read_ranks(paths[0])
    a = [(i, known[i]) for i in read_encoder(paths[0]).encode_ordinary(" " + text)] if text else []
    b = [(i, alignment.piece_bytes(pieces.id_to_piece(i))) for i in pieces.encode(text)] if text else []
    whole = (" " + text).encode() if text else b""
    if b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
        return []
    found, own, at = [], ([], []), [0, 0]
    queues = list(reversed(a)), list(reversed(b))
    while queues[0] or queues[1]:
        side = 0 if at[0] <= at[1] else 1
        token, piece = queues[side].pop()
        own[side].append(token)
        at[side] += len(piece)
        if at[0] == at[1]:
            found.append(own)
            own = ([], [])
    return found


@pytest.mark.parametrize("frequent", [alignment.FREQUENT_PAIRS, 3, 0])
def test_links_match_a_plain_walk(spark, paths, frequent):
    rows = [(i if i != 4 else None, t, "x", 1) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs string, row int").repartition(3)
    found = alignment.link_scores(docs, *paths, frequent=frequent).collect()
    cut = {i: groups(t, paths) for i, t in enumerate(TEXTS)}
    links = {i: [(a, b) for g in gs for a in g[0] for b in g[1]] for i, gs in cut.items()}
    held = Counter(pair for own in links.values() for pair in set(own))
    best = defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    want = []
    for i, gs in cut.items():
        told = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in gs)
        want.append((
            i if i != 4 else None, sum(len(a) for a, _ in gs), sum(len(b) for _, b in gs), len(gs), len(links[i]),
            sum(held[x] == best[x[0]] for x in links[i]), sum(held[x] for x in links[i]), hashlib.sha256(told.encode()).hexdigest() if told else ""))
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)
    assert {i for i, gs in cut.items() if not gs} == {0, 1, 9} | {i for i in (10,) if not cut[i]}


def test_galloping_finds_what_halving_finds():
    r = np.random.default_rng(3)
    long = np.unique(r.integers(0, 10_000, 3000))
    wanted = np.unique(r.integers(0, long[-1], 500))
    assert (alignment.gallop(long, np.zeros(len(wanted), np.int64), wanted) == np.searchsorted(long, wanted)).all()


def test_large_groups_count_like_small_ones(monkeypatch):
    a, b = np.array([7, 7, 8, 7, 1]), np.array([3, 3, 4, 9])
    cuts = np.array([0, 4, 5]), np.array([0, 3, 4])
    plain = [x.tolist() for x in alignment.linked(np.array([0, 2]), a, b, *cuts)]
    monkeypatch.setattr(alignment, "LARGE_GROUP", 1)
    assert [x.tolist() for x in alignment.linked(np.array([0, 2]), a, b, *cuts)] == plain
    assert plain[2] == [6, 3, 2, 1, 1]


def test_no_documents(spark, paths):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.link_scores(empty, *paths).collect() == []
