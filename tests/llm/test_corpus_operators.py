"""Every corpus operator against a plain computation, on small rows with odd ones among them.

All texts are made up for the tests, secrets and insults included.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from loam.llm import contamination, copies, language, near_copies, packing, quality, repeats, sampling, secrets, token_counts, toxicity

SCHEMA = "doc_id long, text string, lang string, copies string, rank int"
LETTERS = "abcdefghij"


def prose(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choices(LETTERS, k=r.randint(2, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    base = prose(1, 200)
    passage = prose(2, 60)
    texts = {
        1: " ".join(base),
        2: " ".join(base).upper(),
        3: " ".join(base[:90] + ["changed"] + base[91:]),
        4: " ".join(prose(3, 40) + passage + prose(4, 30)),
        5: " ".join(prose(5, 20) + passage + prose(6, 10)),
        6: "\n\t".join(passage[:55]),
        7: "", 8: None, 9: "   ", 10: "two words", 11: "Two  Words",
        12: " ".join(["same"] * 120), 13: " ".join(["same"] * 70),
        14: " ".join(prose(7, 9000)), 15: "é è \x85 ü 日本 don't  stop\n \n x",
    }
    out = [(i, t, "xx", "c", i % 3) for i, t in texts.items()]
    return [*out, out[2], out[6], (None, "no id here", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def lower(text):
    return (text or "").encode().lower()


def test_exact_copies_have_one_owner(docs, rows):
    found = {r["text"]: r for r in copies.distinct_texts(docs, copies="n").collect()}
    by_text = {}
    for i, text, *_ in rows:
        by_text.setdefault(lower(text), []).append(i)
    assert {lower(t) for t in found} == set(by_text)
    for text, row in found.items():
        ids = by_text[lower(text)]
        assert (row["n"], row["doc_id"]) == (len(ids), max((i for i in ids if i is not None), default=None))
        assert row["copies"] == ("c" if row["doc_id"] else None)


def test_radix_trie_splits_and_spills(monkeypatch):
    texts = [b"", b"a", b"ab", b"abc", b"abd", b"b", b"ab"]
    root = copies.Node(b"")
    for t in texts:
        copies.insert(root, t).copies += 1
    assert sorted(n.copies for n in copies.owned(root)) == [1, 1, 1, 1, 1, 2]
    monkeypatch.setattr(copies, "TRIE_BYTES", 1)
    batch = pa.RecordBatch.from_pydict({"id": [1, 5, 3, 2], "t": ["x", "X", "y", "y"], "n": [1, 1, 1, 1], "k": [0, 0, 1, 1]})
    merged = pa.Table.from_batches(copies.merge_copies("t", "id", "n", True, ("k",))(iter([batch]))).to_pylist()
    assert sorted((r["id"], r["n"]) for r in merged) == [(3, 2), (5, 2)]


def test_repeated_text_is_not_held(monkeypatch):
    """A trie keeps the rows of owners only, however often their texts come."""
    monkeypatch.setattr(copies, "TRIE_BYTES", 1 << 20)
    batch = pa.RecordBatch.from_pydict({"id": [1, 2, 3], "t": ["x" * 100_000, "y", "x" * 100_000], "n": [1, 1, 1], "k": [0, 0, 0]})
    before, most = pa.total_allocated_bytes(), 0

    def batches():
        nonlocal most
        for i in range(300):
            most = max(most, pa.total_allocated_bytes() - before)
            yield pa.concat_batches([batch]).set_column(0, "id", pa.array([3 * i, 3 * i + 1, 3 * i + 2]))

    for key in ((), ("k",)):
        merged = pa.Table.from_batches(copies.merge_copies("t", "id", "n", True, key)(batches())).to_pylist()
        assert sorted((r["id"], len(r["t"]), r["n"]) for r in merged) == [(898, 1, 300), (899, 100_000, 600)]
    assert most < 8 << 20


def test_repeated_passages(docs, rows):
    texts = {i: (t or "").encode().split() for i, t, *_ in rows if i}
    first = {}
    for i in sorted(texts):
        for p in range(len(texts[i]) - 49):
            first.setdefault(tuple(texts[i][p : p + 50]), i)
    found = repeats.without_repeats(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        words = texts.get(r["doc_id"], b"no id here".split())
        gone = set()
        for p in range(len(words) - 49):
            if first[tuple(words[p : p + 50])] < r["doc_id"]:
                gone |= set(range(p, p + 50))
        left = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        assert (r["n_words"], r["n_removed"], r["text"]) == (len(words), len(gone), left)


def shingles(text):
    words = lower(text).split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_unrelated_texts_with_a_common_line_are_not_all_compared(spark, monkeypatch):
    # With only one shingle known as common, the line's shingles land in the prefixes, as others would in a very large corpus.
    monkeypatch.setattr(near_copies, "COMMON_SHINGLES", 1)
    compared, verified = [], near_copies.verified

    def counting(pairs, docs):
        compared.append(pairs.select("a", "b").distinct().count())
        return verified(pairs, docs)

    monkeypatch.setattr(near_copies, "verified", counting)
    line = " ".join(f"common{i}" for i in range(12))
    texts = [f"{line} " + " ".join(f"w{i}x{j}" for j in range(40)) for i in range(400)]
    family = " ".join(f"kin{j}" for j in range(60))
    texts += [f"{line} {family} {i}" for i in range(100)]
    found = near_copies.near_copy_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: min(i, 400) for i in range(len(texts))}
    assert sum(compared) < 20 * len(texts)


def test_large_family_near_the_limit_meets_in_few_pairs(spark, monkeypatch):
    """Made-up copies of one text, each with changes of its own, most pairs of which are just too different."""
    met, across = [], near_copies.across

    def counting(shelved):
        pairs = across(shelved)
        met.append(pairs.count())
        return pairs

    monkeypatch.setattr(near_copies, "across", counting)
    base, texts = prose(21, 150), []
    for i in range(400):
        own = list(base)
        for at in random.Random(i).sample(range(150), 2 + i % 5):
            own[at] = f"edit{i}x{at}"
        texts.append(" ".join(own))
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    found = near_copies.near_copy_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(root))
    assert sum(met) < 10 * len(texts)


@pytest.mark.parametrize("common, few", [(500_000, 64), (1, 0)])
def test_near_copies_among_many(spark, monkeypatch, common, few):
    """A family of copies larger than a short run, pairs near the limit, and unrelated texts."""
    monkeypatch.setattr(near_copies, "COMMON_SHINGLES", common)
    monkeypatch.setattr(near_copies, "FEW_APART", few)
    base = prose(11, 60)
    texts = {}
    for i in range(30):
        own = list(base)
        for at in random.Random(i).sample(range(60), 1 + i % 3):
            own[at] = f"edit{i}"
        texts[100 + i] = " ".join(own)
    texts |= {i: " ".join(prose(i, 30)) for i in range(10)} | {50: "a b", 51: "A B", 52: "", 53: None, 54: "a b c d e f g h", 55: "a b c d e f g h i"}
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sorted(sets), 2):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                root[a] = root[b] = min(root[a], root[b])
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: r for r in near_copies.near_copy_classes(frame).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == root
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in sets.items()}


def test_benchmark_spans(spark, docs, rows):
    words = {i: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t).decode()) for i, t, *_ in rows if i}
    items = {1: " ".join(words[4][45:70]), 2: "two words", 3: "", 4: None, 5: "never seen anywhere", 6: " ".join(["same"] * 13)}
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    for block in (2_000_000, 5):
        span = contamination.benchmark_spans(docs, bench, block_words=block)
        got = {r["doc_id"]: r for r in docs.select("doc_id", contamination.words_hit(span["spans"]).alias("n"), span["n_words"].alias("w")).collect()}
        for i, own in words.items():
            hit = set()
            for text in items.values():
                item = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text).decode())
                size = min(13, len(item))
                windows = {tuple(item[p : p + size]) for p in range(len(item) - size + 1)} if item else set()
                for p in range(len(own) - size + 1):
                    if tuple(own[p : p + size]) in windows:
                        hit |= set(range(p, p + size))
            assert (got[i]["w"], got[i]["n"]) == (len(own), len(hit))


def test_packing_places_every_token_once(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    tokenizers = pytest.importorskip("tokenizers")
    slow = tokenizers.Tokenizer.from_file(path + ".json")
    pieces = packing.pack(packing.token_pieces(docs, path + ".tiktoken")).toPandas()
    by_doc = {i: g.drop_duplicates("piece").sort_values("piece") for i, g in pieces.groupby("doc_id")}
    for i, text, *_ in rows:
        if i:
            ids = b"".join(by_doc[i].ids)
            assert np.frombuffer(ids, "<u4").tolist() == [*slow.encode(text or "", add_special_tokens=False).ids, 2]
            assert (by_doc[i].length[1:] == 1024).all()
    for _, one in pieces.sort_values("offset").groupby("sequence_id"):
        assert one.offset.tolist() == (one.length.cumsum() - one.length).tolist() and one.length.sum() <= 1024


def test_token_ids_wait_densely_compressed(docs, monkeypatch):
    waiting, kept = [], packing.kept
    monkeypatch.setattr(packing, "kept", lambda *args, **more: waiting.append(kept(*args, **more)) or waiting[-1])
    corpus_pipeline.packed(docs.sparkSession, docs, "")
    files = [pq.ParquetFile(f.removeprefix("file://")) for f in waiting[0].inputFiles()]
    assert {f.metadata.row_group(0).column(0).compression for f in files if f.metadata.num_rows} == {"ZSTD"}


def test_packed_corpus_holds_its_tokens(spark, docs, rows):
    out = corpus_pipeline.packed(spark, docs, "").toPandas()
    assert (out.ids.map(len) == 4 * out.length).all()
    assert (out.ids.map(zlib.crc32) == out.ids_crc32).all()
    assert (out.piece == 0).sum() == len(rows)


def test_best_fit_is_tight():
    counts = {1024: 3, 700: 5, 324: 5, 512: 4, 1: 7}
    plan = packing.best_fit(counts)
    assert plan.sequences == 3 + 5 + 2 + 1
    assert packing.best_fit({}).sequences == 0


def test_token_counts_match_greedy(docs, rows):
    pieces = [b" a", b" ab", b"b", b"bcd", b"c", b"a", b"d", b" ", b"cd"]
    automaton, known = token_counts.build(pieces), set(pieces)

    def greedy(word):
        n = at = 0
        while at < len(word):
            size = next((k for k in range(len(word) - at, 0, -1) if word[at : at + k] in known), 0)
            if not size:
                return 1
            n, at = n + 1, at + size
        return n

    for seed in range(300):
        word = (" " + "".join(random.Random(seed).choices("abcd" if seed % 5 else "abcdx", k=seed % 9))).encode()
        assert token_counts.count_pieces(automaton, word) == greedy(word), word


def test_secrets_are_scanned_once_per_content(spark, tmp_path, monkeypatch):
    # Made-up credentials.
    texts = [(1, "x token = abcdef12 y"), (2, "x token = abcdef12 y"), (3, "AKIA" + "Q7" * 8), (4, None), (5, "PassWord: 'abc' api_key=" + "0af" * 8), (None, "é secret=zzzzzz"), (4, "")]
    frame = spark.createDataFrame(texts, "path long, text string")
    ledger = str(tmp_path / "ledger")
    found = secrets.scan_versions(frame, "path", "text", ledger)
    got = Counter((r["path"], tuple((x["kind"], x["start"], x["end"]) for x in r["findings"])) for r in found.collect())
    one = (("assign", 2, 18),)
    assert got == Counter([(1, one), (2, one), (3, (("access", 0, 20),)), (4, ()), (4, ()), (5, (("assign", 16, 48), ("hex", 24, 48))), (None, (("assign", 2, 15),))])
    assert spark.read.parquet(ledger).count() == 5
    more = frame.union(spark.createDataFrame([(9, "new secret=abcdefg")], frame.schema))
    assert secrets.scan_versions(more, "path", "text", ledger).count() == 8
    assert spark.read.parquet(ledger).count() == 6
    # As two runs at once would leave it: every content twice.
    spark.createDataFrame(spark.read.parquet(ledger).collect(), spark.read.parquet(ledger).schema).write.mode("append").parquet(ledger)
    assert secrets.scan_versions(more, "path", "text", ledger).count() == 8


def test_other_rules_scan_known_contents_again(spark, tmp_path):
    # A made-up credential.
    frame = spark.createDataFrame([(1, "token = abcdef12 pin 1234")], "path long, text string")
    pins = (secrets.Rule("pin", "pin ([0-9]+)", 1, 4),)
    kinds = [
        [x["kind"] for x in secrets.scan_versions(frame, "path", "text", str(tmp_path / "ledger"), rules).first()["findings"]]
        for rules in (secrets.RULES, pins, secrets.RULES)
    ]
    assert kinds == [["assign"], ["pin"], ["assign"]]


def test_classifiers_on_held_out_rows(spark, medium):
    labels = {r["doc_id"]: r for r in spark.read.parquet(f"{medium}/labels.parquet").collect()}
    langs = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{medium}/documents.parquet").collect()}
    good = [r["predicted"] == labels[r["doc_id"]]["quality"] for r in quality.document_quality(spark, medium).collect() if r["held_out"] and r["doc_id"] in labels]
    assert np.mean(good) > 0.9
    known = [r["lang_pred"] == langs[r["doc_id"]] for r in language.document_language(spark, medium).collect() if r["held_out"]]
    assert np.mean(known) > 0.97


def test_toxicity_learns_marked_words():
    # Made-up insults.
    texts = [" ".join(prose(i, 60) + (["grobnik", "slurvish"] if i % 4 == 0 else []) + prose(-i, 20)) for i in range(1, 400)]
    label = [int(i % 4 == 0) for i in range(1, 400)]
    model = toxicity.train(pa.table({"text": texts, "label": label}))
    fresh = toxicity.measures(model.ordinary, model.toxic)([" ".join(prose(9001, 80)), " ".join(prose(9002, 80)) + " grobnik slurvish x"])
    margin = fresh @ model.weights
    assert margin[0] < np.log(0.7 / 0.3) < margin[1]
    assert len(toxicity.train(pa.table({"text": ["a"], "label": [0]})).weights) == 0


def test_toxicity_learns_whatever_the_order():
    # Made-up insults; all texts that hold them come first.
    texts = [" ".join(prose(i, 60) + (["grobnik", "slurvish"] if i <= 40 else []) + prose(-i, 20)) for i in range(1, 400)]
    model = toxicity.train(pa.table({"text": texts, "label": [int(i <= 40) for i in range(1, 400)]}))
    assert len(model.weights)
    fresh = toxicity.measures(model.ordinary, model.toxic)([" ".join(prose(9001, 80)), " ".join(prose(9002, 80)) + " grobnik slurvish x"])
    margin = fresh @ model.weights
    assert margin[0] < np.log(0.7 / 0.3) < margin[1]
    learn, check = toxicity.split(["one toxic text", "another such line", "plain words here", "some more of them"], np.array([1, 1, 0, 0]))
    assert (learn.tolist(), check.tolist()) == ([0, 2], [1, 3])


def test_samples_are_in_random_order(spark):
    frame = spark.range(200).selectExpr("id AS doc_id", "concat('text ', id) AS text", "0 AS label")
    ids = sampling.sampled_texts(frame.select("doc_id", "text"), frame.select("doc_id", "label"), 1000)["doc_id"].to_pylist()
    assert sorted(ids) == list(range(200)) and 60 < np.mean(ids[:100]) < 140


def test_odd_rows_and_empty_tables(spark, docs, rows):
    """NULL, blank and repeated rows get a result from every column operator; empty tables give empty results."""
    empty = docs.where("false")
    model = language.train(pa.table({"text": pa.array([], pa.string()), "label": pa.array([], pa.string())}), np.ones(language.FEATURES, np.float32))
    for frame, n in ((docs, len(rows)), (empty, 0)):
        out = frame.select(
            language.language(model).alias("l"), toxicity.toxicity_score(toxicity.Model(b"", b"", np.zeros(0))).alias("t"),
            quality.quality_score([], quality.text_statistics("text")).alias("q"),
        ).collect()
        assert len(out) == n and all(r["l"]["lang_pred"] == "und" and r["t"] == 0 and r["q"] == 0.5 for r in out)
    items = spark.createDataFrame([], "item_id long, text string")
    assert contamination.drop_contaminated(docs, items).count() == len(rows)
    assert near_copies.drop_near_copies(empty).count() == repeats.without_repeats(empty).count() == copies.distinct_texts(empty, copies="n").count() == 0
    assert packing.pack_documents(empty).count() == 0
