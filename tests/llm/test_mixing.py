"""Source mixes against plain computations and brute force; documents are made up for the test."""

from __future__ import annotations

from collections import Counter
from itertools import product

import numpy as np
import pytest

from loam.llm import mixing


def test_closest_subset_is_the_best_of_all():
    for seed in range(40):
        r = np.random.default_rng(seed)
        sizes = np.unique(r.integers(1, 40, 4))
        counts = r.integers(0, 4, len(sizes))
        budget = int(r.integers(0, 120))
        taken = mixing.closest_subset(sizes, counts, budget)
        gaps = [abs(int(np.dot(sizes, choice)) - budget) for choice in product(*(range(n + 1) for n in counts))]
        assert (taken <= counts).all() and abs(int(sizes @ taken) - budget) == min(gaps)


def test_large_budgets_take_all_lengths_alike():
    sizes, counts = np.arange(1, 2001), np.full(2000, 100)
    budget = int(sizes @ counts) // 3 + 1
    taken = mixing.fill_budget(sizes, counts, budget)
    assert int(sizes @ taken) == budget
    assert abs(taken[1000:] - 33.3).max() < 2


@pytest.fixture(scope="module")
def sized(spark):
    texts = [(s, i, n) for s, many in (("b", 300), ("B", 40), (None, 25), ("é", 30), ("", 3)) for i, n in enumerate([3, 5, 5, 8, 21] * many)]
    rows = [(k if k != 7 else None, " ".join(["w w"] * n), s, "t") for k, (s, _, n) in enumerate(texts)]
    rows += [(10**6, None, "nothing", "t"), (10**6 + 1, " \t\n", "nothing", "t"), (5, "same id", "b", "t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string").repartition(5)
    return mixing.document_sizes(docs).cache()


def test_targets_share_the_budget_by_weight(sized):
    totals = Counter()
    for r in sized.collect():
        totals[r.source] += r["size"]
    found = {r.source: r for r in mixing.source_targets(sized).collect()}
    names = sorted(totals, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    want, open_ = {}, set(names)
    while True:
        rate = (1.5 * sum(totals.values()) - sum(want.values())) / sum(weight[s] for s in open_)
        over = {s for s in open_ if rate * weight[s] > 2 * totals[s]}
        if not over:
            break
        want |= {s: 2 * totals[s] for s in over}
        open_ -= over
    want |= {s: rate * weight[s] for s in open_}
    assert found.keys() == want.keys()
    assert all(found[s].target == pytest.approx(want[s]) and found[s].source_size == totals[s] for s in names)


def test_mix_meets_its_targets(sized, monkeypatch):
    monkeypatch.setattr(mixing, "DRAWN_AT_ONCE", 100)
    monkeypatch.setattr(mixing, "FITTED_WORDS", 64)
    targets = mixing.source_targets(sized)
    rows = mixing.mixed(sized, targets).collect()
    assert len(rows) == sized.count()
    taken, target = Counter(), {}
    for r in rows:
        assert r.taken in (0, r["size"], 2 * r["size"])
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - t) <= 0.5 for s, t in target.items())
    again = mixing.mixed(sized.repartition(2), targets).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, rows))


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, size long")
    assert mixing.mixed(empty, mixing.source_targets(empty)).collect() == []
