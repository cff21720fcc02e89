"""Near copies: documents whose word shingles overlap by a Jaccard similarity of at least 0.75.

An exact grouped prefix join.  If every document lists its shingles in one global order, two
similar documents share one among the first quarter.  Common shingles come last in that order,
so those prefixes hold rare ones, which few documents share.

1. Documents with the same set are one class; classes with the same size and prefix are one group.
2. Each group posts its prefix once.  Groups that meet under a shingle and whose sizes and
   positions allow the similarity are candidates.
3. Candidate groups are expanded to their classes, which are verified on whole sets.

Where many groups meet under one shingle, all pairs would be too many.  There only neighbours and
one pivot are compared at first.  That links nearly all of a large family of copies; whatever is
still apart after that is compared later, so no link between components is missed.  Where that would
still be many pairs, as with unrelated texts that share a line, those texts' shingles are counted and each text
is met again under its rarest ones.

A large family whose members differ about as much as the limit allows is not held together by one pivot.  So sets
under crowded shingles are compared with random others first, and after that no pair is met whose sketches
show that the sets differ too much.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loam.llm.graph import components
from loam.llm.store import kept, kept_by
from loam.llm.words import blocks, byte_rules, releasing, sequence_hashes, trimmed, window_starts

# Ship this module's code with each task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 5
#: The most common shingles that are put last in the global order.  The links are the same for any number.
COMMON_SHINGLES = 500_000
#: Groups under one shingle up to which all pairs are candidates at once.
SHORT_RUN = 8

#: Sets outside a shingle's largest component up to which they are compared with all others there.
FEW_APART = 64

#: Columns that hold the sketch of a set, 64 bits each.
SKETCH = [f"bits_{i}" for i in range(8)]

SIGNATURE = f"struct<n_shingles:bigint,set_key:bigint,group_key:bigint,prefix:array<bigint>,{','.join(f'{c}:bigint' for c in SKETCH)}>"


def shingle_sets(texts: pa.Array, common: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; ``common`` ones are numbered from 2^63 on, the most common last."""
    rules = byte_rules(fold_case=True)
    known = np.argsort(common) if common is not None and len(common) else None
    for lo, hi, found in blocks(texts, rules):
        start, length = window_starts(found.first, SHINGLE_WORDS, short=True)
        hashes = sequence_hashes(found.hash, start, length) >> np.uint64(1)
        at = np.searchsorted(start, found.first)
        if known is not None:
            ordered = common[known]
            place = np.minimum(np.searchsorted(ordered, hashes), len(ordered) - 1)
            there = ordered[place] == hashes
            hashes[there] = np.uint64(1 << 63) + known[place[there]].astype(np.uint64)
        for begin, end in zip(at[:-1].tolist(), at[1:].tolist()):
            own = np.sort(hashes[begin:end])
            yield own[np.append(True, own[1:] != own[:-1])] if len(own) else own


def common_shingles(docs: DataFrame) -> np.ndarray:
    """The most common shingles of all documents, the most common last.

    Each batch reports those that several different documents in it share; their sums are exact enough for an order.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {int(x.sum()): x for x in shingle_sets(batch.column(0)) if len(x)}
            found, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets.values()]), return_counts=True)
            often = n >= 2
            yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(n[often])], ["shingle", "n"])

    sums = docs.select("text").mapInArrow(releasing(count), "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = sums.orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).toArrow()
    return top["shingle"].to_numpy().view(np.uint64)[::-1].copy()


def signatures(common: np.ndarray) -> Callable[[pa.Array], pa.Array]:
    """Function from texts to set size, a key of the whole set, a key of size and prefix, the prefix, and a sketch."""

    def run(texts: pa.Array) -> pa.Array:
        n, keys, prefixes, sketches = [], [], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for own in shingle_sets(texts, common):
            prefix = own[: len(own) - -(-3 * len(own) // 4) + 1]
            n.append(len(own))
            keys.append(own)
            prefixes.append(prefix)
            sketches.append(sketch(own))
        sizes = np.array(n, np.int64)
        ends = np.cumsum([0, *map(len, prefixes[1:])])
        key = whole_hashes(keys, sizes)
        group = whole_hashes(prefixes[1:], sizes)
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(prefixes).view(np.int64)))
        bits = np.concatenate(sketches).reshape(-1, len(SKETCH)).T
        return pa.StructArray.from_arrays(
            [pa.array(sizes), pa.array(key), pa.array(group), lists, *map(pa.array, bits)], ["n_shingles", "set_key", "group_key", "prefix", *SKETCH]
        )

    return run


def sketch(own: np.ndarray) -> np.ndarray:
    """A set as a few bits, each telling whether an odd number of its shingles fall on that bit.

    A shingle that only one of two sets has changes one bit, so sketches differ in no more bits than sets in shingles.
    """
    place = (own * np.uint64(0x9E3779B97F4A7C15)) % np.uint64((1 << 61) - 1) % np.uint64(64 * len(SKETCH))
    return np.packbits(np.bincount(place.astype(np.int64), minlength=64 * len(SKETCH)) % 2 == 1).view(np.int64)


def whole_hashes(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """One hash per set and size."""
    out = np.zeros(len(sets), np.int64)
    for i, own in enumerate(sets):
        if len(own):
            out[i] = sequence_hashes(own, np.array([0]), len(own)).view(np.int64)[0] ^ int(sizes[i])
    return out


def sizes_fit(n_a, n_b):
    """Whether sets of these sizes can have the similarity (for arrays and columns)."""
    return (4 * n_a >= 3 * n_b) & (4 * n_b >= 3 * n_a)


def may_link(n_a: Column, n_b: Column, common: Column) -> Column:
    """Whether sets with ``common`` shingles in both prefixes can have the similarity.

    Beyond the shorter prefix there are at most as many common shingles as that set has left, and
    similar sets share three sevenths of their sizes' sum.
    """
    left = F.greatest(F.ceil(0.75 * n_a), F.ceil(0.75 * n_b)) - 1
    return sizes_fit(n_a, n_b) & (7 * (common + left) >= 3 * (n_a + n_b))


def early(n_a: Column, left_a: Column, n_b: Column, left_b: Column) -> Column:
    """Whether a shingle can be the first that two similar sets share, given how many each has from there on."""
    return 7 * F.least(left_a, left_b) >= 3 * (n_a + n_b)


def close(a: str, b: str) -> Column:
    """Whether sets ``a`` and ``b`` (prefixes of their columns) can have the similarity, by sizes and sketches.

    Similar sets differ in at most a seventh of their sizes' sum.
    """
    n_a, n_b = F.col(f"{a}n"), F.col(f"{b}n")
    bits = [F.bit_count(F.col(f"{a}{c}").bitwiseXOR(F.col(f"{b}{c}"))) for c in SKETCH]
    return sizes_fit(n_a, n_b) & (7 * reduce(add, bits) <= n_a + n_b)


#: Candidate pairs with their sizes and how many shingles they met under, or postings of crowded shingles
#: (``b`` NULL) with how many shingles the set has from there on.
MEETINGS = "shingle long, a long, b long, n_a long, n_b long, common long, left long"


def meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From postings sorted by shingle: candidate pairs of groups, and the postings of crowded shingles.

    Rows stream through: of a run that goes on in the next batch only the last rows and its pivot are held.
    """
    names, schema = ("shingle", "id", "n", "left"), pa.schema([(x.split()[0], pa.int64()) for x in MEETINGS.split(", ")])
    held = {c: np.zeros(0, np.int64) for c in names}
    pivot, crowded = None, False
    for batch in batches:
        old = len(held["shingle"])
        x = {c: np.concatenate([held[c], batch.column(i).to_numpy(zero_copy_only=False)]) for i, c in enumerate(names)}
        total = len(x["shingle"])
        if total == 0:
            continue
        opens = np.flatnonzero(np.append(True, np.diff(x["shingle"]) != 0))
        sizes = np.diff(np.append(opens, total))
        run = np.repeat(np.arange(len(opens)), sizes)
        long = sizes > SHORT_RUN
        goes_on = crowded and old > 0
        long[0] |= goes_on
        left, right = [], []
        for step in range(1, SHORT_RUN):
            i = np.flatnonzero(run[step:] == run[:-step])
            if step > 1:
                i = i[~long[run[i]]]
            i = i[i + step >= old]
            left.append(i)
            right.append(i + step)
        first = {c: x[c][opens][run] for c in names}
        if goes_on:
            for c in names:
                first[c][run == 0] = pivot[c]
        star = np.flatnonzero(long[run] & (np.arange(total) >= old))
        a, b = np.concatenate(left), np.concatenate(right)
        one = np.stack([np.concatenate([x[c][a], first[c][star]]) for c in ("id", "n")])
        other = np.stack([np.concatenate([x[c][b], x[c][star]]) for c in ("id", "n")])
        keep = sizes_fit(one[1], other[1]) & (one[0] != other[0])
        one, other = one[:, keep], other[:, keep]
        swap = one[0] > other[0]
        low, high = np.where(swap, other, one), np.where(swap, one, other)
        pairs, common = np.unique(np.stack([low[0], high[0], low[1], high[1]]), axis=1, return_counts=True) if low.size else (np.zeros((4, 0), np.int64), np.zeros(0, np.int64))
        yield pa.RecordBatch.from_arrays([pa.nulls(len(common), pa.int64()), *map(pa.array, pairs), pa.array(common), pa.nulls(len(common), pa.int64())], schema=schema)
        many = long[run]
        if goes_on:
            many[:old] = False
        full = np.flatnonzero(many)
        none = pa.nulls(len(full), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(x["shingle"][full]), pa.array(x["id"][full]), none, pa.array(x["n"][full]), none, none, pa.array(x["left"][full])], schema=schema)
        crowded = bool(long[-1])
        if not (goes_on and len(opens) == 1):
            pivot = {c: x[c][opens[-1]] for c in names}
        tail = max(int(opens[-1]), total - SHORT_RUN)
        held = {c: v[tail:] for c, v in x.items()}


def similar(a: pa.Array, b: pa.Array) -> pa.Array:
    """Whether two sets, given as sorted lists, have a Jaccard similarity of at least 0.75."""
    out = []
    values = [(x.flatten().to_numpy(), np.append(0, np.cumsum(x.value_lengths().to_numpy()))) for x in (a, b)]
    (one, at), (other, to) = values
    for i in range(len(a)):
        x, y = one[at[i] : at[i + 1]], other[to[i] : to[i + 1]]
        both = np.sort(np.concatenate([x, y]))
        same = int((both[1:] == both[:-1]).sum())
        out.append(100 * same >= 75 * (len(x) + len(y) - same))
    return pa.array(out, pa.bool_())


def set_column(text: str) -> Column:
    def run(texts: pa.Array) -> pa.Array:
        sets = list(shingle_sets(texts))
        ends = np.cumsum([0, *map(len, sets)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)))

    return F.arrow_udf(run, "array<bigint>")(F.col(text))


def verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of documents that are similar, by their whole sets."""
    pairs = kept(pairs.select("a", "b").distinct(), "candidates")
    ids = pairs.select("a").union(pairs.select("b")).distinct().toDF("doc_id")
    sets = kept(docs.join(ids, "doc_id", "left_semi").select("doc_id", set_column("text").alias("items")), "sets")
    both = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    return kept(both.where(F.arrow_udf(trimmed(similar), "boolean")(F.col("x"), F.col("y"))).select("a", "b"), "links")


def near_copy_classes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs`` (doc_id, text).

    Words are split at white space with A-Z in lower case.  A document with fewer than five words has one
    shingle, all of them; NULL texts and texts without words have none and are linked with nothing.
    Documents with equal sets are linked.  Rows repeated under one doc_id are each judged by their own text,
    and a NULL doc_id is never the one that names a component if there is another.
    """
    common = common_shingles(docs)
    signed = lambda part: part.withColumn("s", F.arrow_udf(trimmed(signatures(common)), SIGNATURE)(F.col("text"))).select("doc_id", "text", "s.*")
    texts = docs.select("doc_id", "text")
    known = kept_by(texts.where("doc_id IS NOT NULL"), "texts", "doc_id", signed)
    unnamed = kept(signed(texts.where("doc_id IS NULL")).drop("text"), "unnamed")
    some = known.where("n_shingles > 0")
    classes = kept(some.groupBy("n_shingles", "set_key", "group_key").agg(F.min("doc_id").alias("id"), *[F.min(c).alias(c) for c in SKETCH]), "classes")
    groups = classes.groupBy("n_shingles", "group_key").agg(F.min("id").alias("leader"), F.count("*").alias("classes"))
    members = kept(classes.join(groups, ["n_shingles", "group_key"]).select("id", "leader", "classes", F.col("n_shingles").alias("n"), *SKETCH), "members")

    leaders = members.where("id = leader").select(F.col("id").alias("doc_id"))
    prefixes = some.join(leaders, "doc_id", "left_semi").dropDuplicates(["doc_id", "group_key"])
    postings = prefixes.select(F.posexplode("prefix").alias("at", "shingle"), F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"))
    postings = postings.select("shingle", "id", "n", (F.col("n") - F.col("at")).alias("left"))
    met = kept(postings.repartition("shingle").sortWithinPartitions("shingle", "id").mapInArrow(releasing(meetings), MEETINGS), "meetings")
    group_pairs = met.where("b IS NOT NULL").groupBy("a", "b", "n_a", "n_b").agg(F.sum("common").alias("common"))
    likely = may_link(F.col("n_a"), F.col("n_b"), F.col("common"))

    inside = members.where("id <> leader").select(F.col("leader").alias("a"), F.col("id").alias("b"))
    links = verified(group_pairs.where(likely).select("a", "b").union(inside), known)
    found = kept(components(links), "components")
    found = joined(found, verified(side_by_side(crowds(met, placed(members, found))), known))
    found = joined(found, verified(still_apart(met, group_pairs, members, found, known), known))
    smallest = found.groupBy("root").agg(F.min("node").alias("component_id"))
    named = found.join(smallest, "root").select(F.col("node").alias("id"), "component_id")
    by_class = classes.join(named, "id", "left").select("n_shingles", "set_key", F.coalesce("component_id", "id").alias("component_id"))
    rows = known.select("doc_id", "n_shingles", "set_key").union(unnamed.select("doc_id", "n_shingles", "set_key"))
    return rows.join(by_class, ["n_shingles", "set_key"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def joined(found: DataFrame, links: DataFrame) -> DataFrame:
    """Components after more links, worked out on the components alone."""
    sides = links.join(found.toDF("a", "root_a"), "a", "left").join(found.toDF("b", "root_b"), "b", "left")
    later = components(sides.select(F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b")))
    moved = found.join(later.toDF("root", "top"), "root", "left").select("node", F.coalesce("top", "root").alias("root"))
    return kept(moved.union(later).distinct(), "components")


def placed(members: DataFrame, found: DataFrame) -> DataFrame:
    """``members`` with the ``root`` of their component so far."""
    rooted = members.join(found.toDF("id", "root"), "id", "left")
    return kept(rooted.withColumn("root", F.coalesce("root", "id")), "placed")


def crowds(met: DataFrame, placed: DataFrame) -> DataFrame:
    """Postings (shingle, id, n, left, root, sketch) of all classes under crowded shingles."""
    crowded = met.where("b IS NULL").select("shingle", F.col("a").alias("leader"), "left")
    return crowded.join(placed.select("leader", "id", "n", "root", *SKETCH), "leader").drop("leader")


def side_by_side(postings: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of neighbours in different components, under each shingle in a random but fixed order of its own."""
    order = Window.partitionBy("shingle").orderBy(F.xxhash64("id", "shingle"))
    sides = postings.withColumn("x", F.lag(F.struct("id", "n", "root", *SKETCH)).over(order))
    return sides.where((F.col("x.root") != F.col("root")) & close("x.", "")).select(F.least("x.id", "id").alias("a"), F.greatest("x.id", "id").alias("b"))


def shelves(postings: DataFrame) -> DataFrame:
    """``postings`` (shingle, id, n, left, root, sketch) of shingles that several components hold, with the largest of these and how many sets lie outside it."""
    sizes = postings.groupBy("shingle", "root").count()
    several = sizes.groupBy("shingle").agg(
        F.max(F.struct("count", "root"))["root"].alias("largest"), (F.sum("count") - F.max("count")).alias("outside"), F.count("*").alias("roots"))
    return kept(postings.join(several.where("roots > 1").drop("roots"), "shingle"), "shelves")


def across(shelved: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` in different components for which a shingle can be the first that they share."""
    x, y = shelved.where("root <> largest").alias("x"), shelved.alias("y")
    apart = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.root") != F.col("y.root")) & close("x.", "y.")
    first = early(F.col("x.n"), F.col("x.left"), F.col("y.n"), F.col("y.left"))
    once = (F.col("y.root") == F.col("y.largest")) | (F.col("x.id") < F.col("y.id"))
    return x.join(y, apart & first & once).select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))


def rarest_first(chosen: DataFrame, docs: DataFrame) -> DataFrame:
    """Postings of the ``chosen`` sets (id, root, sketch) under the first quarter of their shingles, in order of how many of these sets hold them.

    Two similar sets share one of these too, whatever the order.  Shingles of a single set are counted but not posted.
    """
    sets = docs.join(chosen.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id", "set_key"])
    items = kept(sets.select(F.col("doc_id").alias("id"), "set_key", F.col("n_shingles").alias("n"), F.explode(set_column("text")).alias("shingle")), "items")
    often = items.groupBy("shingle").agg(F.count("*").alias("often"))
    ordered = items.join(often, "shingle").groupBy("id", "set_key", "n").agg(F.sort_array(F.collect_list(F.struct("often", "shingle"))).alias("items"))
    prefix = F.slice("items", F.lit(1), (F.col("n") - F.ceil(0.75 * F.col("n")) + 1).cast("int"))
    posted = ordered.select("id", "n", F.posexplode(prefix).alias("at", "item")).where("item.often > 1")
    return posted.select("item.shingle", "id", "n", (F.col("n") - F.col("at")).alias("left")).join(chosen, "id")


def still_apart(met: DataFrame, group_pairs: DataFrame, members: DataFrame, found: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs of classes that may be similar, weren't compared, and lie in different components so far.

    Under each crowded shingle the classes outside its largest component are compared with all others, where
    it can be the first shingle that the two share.  If there are many outside, all of its classes are met again under
    their rarest shingles instead.  Pairs whose first one isn't crowded have met, but not under
    all they share: they get the benefit of every crowded shingle that both may have.  Groups of several classes
    were compared by their leaders alone; now each of their classes is compared.
    """
    here = placed(members, found)
    shelved = shelves(crowds(met, here))
    many = kept(shelved.where(F.col("outside") > FEW_APART).select("id", "root", *SKETCH).distinct(), "many")
    met_there = across(shelved.where(F.col("outside") <= FEW_APART)).union(across(shelves(rarest_first(many, docs))))

    more = met.where("b IS NULL").groupBy(F.col("a").alias("id")).agg(F.count("*").alias("more"))
    both = group_pairs.join(more.toDF("a", "more_a"), "a").join(more.toDF("b", "more_b"), "b")
    likely = may_link(F.col("n_a"), F.col("n_b"), F.col("common") + F.least("more_a", "more_b"))
    compared = group_pairs.where(may_link(F.col("n_a"), F.col("n_b"), F.col("common"))).select("a", "b")
    near = both.where(likely).select("a", "b").union(compared).distinct()
    several = here.where("classes > 1").select(F.col("leader").alias("a"), F.col("leader").alias("b")).distinct()
    one, other = (here.select(F.col("leader").alias(c), F.struct("id", "root", "n", *SKETCH).alias(f"in_{c}")) for c in "ab")
    pairs = near.union(several).join(one, "a").join(other, "b").where((F.col("in_a.root") != F.col("in_b.root")) & close("in_a.", "in_b."))
    pairs = met_there.union(pairs.select(F.least("in_a.id", "in_b.id").alias("a"), F.greatest("in_a.id", "in_b.id").alias("b")))
    return pairs.join(compared, ["a", "b"], "left_anti")


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and the smallest doc_id that links lead to."""
    return near_copy_classes(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each component, the one with the smallest doc_id, with all its columns."""
    found = near_copy_classes(docs.select("doc_id", "text"))
    others = found.where("component_id <> doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)
