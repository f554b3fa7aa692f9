"""Find near duplicates: documents whose sets of five-word shingles overlap by at least 80 per cent.

1. Documents with equal sets form one *class*, so exact copies cost nothing later.
2. All shingles have one global order: by hash, with the most frequent ones
   last. Two sets that overlap by 80 % must share a shingle among the first
   fifth of either set; only those are shuffled.
3. The global order is also cut into fragments. A candidate pair's overlap is
   counted in every fragment separately, and the counts are summed per pair.
4. In a large group of near copies, classes are first compared with the group's
   most central member, then with a few others taken at random, then with more.
   Connected pairs need no comparison, so hardly any are left when at last all
   pairs that are not connected are compared, and no link is lost.

Nulls and odd rows: documents without words have no shingles and link with
nothing; fewer than five words count as one shingle. Repeated rows stay
repeated. Rows without an id get the class's smallest id, or null if it has none.
Texts that share an id are told apart by their hash, ``body``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.llm.text import Words, broadcast_if_small, mixed, saved, text_session

#: So many of the most frequent shingles are put last in the global order. This bounds what every
#: task is sent; the order changes the time that the search takes, but never its result.
FREQUENT = 1_000_000
FRAGMENTS = 3


def distinct_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text in ascending order, one text after another, and per text its range."""
    values, first = Words(texts).shingles()
    for a, b in zip(first[:-1], first[1:], strict=True):
        values[a:b].sort()
    new = np.ones(len(values) + 1, bool)
    new[1:-1] = values[1:] != values[:-1]
    new[first] = True
    before = np.concatenate([[0], np.cumsum(new[:-1])])
    return values[new[:-1]], before[first]


def set_ids(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One positive 64-bit number per set of shingles; 0 for an empty set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(values + np.uint64(1)), dtype=np.uint64)])
    sizes = np.diff(first).astype(np.uint64)
    ids = mixed(sums[first[1:]] - sums[first[:-1]] + sizes) >> np.uint64(1)
    return np.where(sizes > 0, np.maximum(ids, np.uint64(1)), np.uint64(0)).view(np.int64)


def summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document with its set's id and size, and rows with the shingles that a batch holds repeatedly."""
    for batch in batches:
        values, first = distinct_shingles(batch.column("text"))
        ids, n = set_ids(values, first), batch.num_rows
        yield pa.record_batch({"doc": batch.column("doc"), "body": batch.column("body"), "class": ids, "size": np.diff(first), "shingle": pa.nulls(n, pa.int64())})
        _, different = np.unique(ids, return_index=True)
        found = np.sort(np.concatenate([*(values[first[i] : first[i + 1]] for i in different), values[:0]]))
        begins = np.flatnonzero(np.append(True, found[1:] != found[:-1])[: len(found)])
        counts = np.diff(np.append(begins, len(found)))
        often = np.flatnonzero(counts > 1)
        none = pa.nulls(len(often), pa.int64())
        yield pa.record_batch({"doc": none, "body": none, "class": none, "size": counts[often], "shingle": found[begins[often]].view(np.int64)})


def least_overlap(size):
    """The smallest overlap with which a set of this size can reach 80 %."""
    return (80 * size + 99) // 100


def leading_shingles(frequent: np.ndarray, ranks: np.ndarray):
    """The part of each set in which any partner must share a shingle. Copies within a batch are passed on once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, first = distinct_shingles(batch.column("text"))
            ids, sizes = set_ids(values, first), np.diff(first)
            rank = np.zeros(len(values), np.int64)
            if len(frequent):
                at = np.minimum(np.searchsorted(frequent, values), len(frequent) - 1)
                rank = np.where(frequent[at] == values, ranks[at], 0)
            _, different = np.unique(ids, return_index=True)
            different = different[ids[different] != 0]
            leads = []
            for i in different:
                a, b = first[i], first[i + 1]
                leads.append(a + np.argsort(rank[a:b], kind="stable")[: b - a - least_overlap(b - a) + 1])
            many = [len(x) for x in leads]
            taken = np.concatenate([*leads, np.empty(0, np.int64)])
            yield pa.record_batch({"shingle": values[taken].view(np.int64), "size": np.repeat(sizes[different], many), "class": np.repeat(ids[different], many), "position": np.concatenate([*(np.arange(n) for n in many), np.empty(0, np.int64)])})

    return run


LEADS = "shingle long, size long, class long, position long"


def has_partner(x: np.ndarray) -> np.ndarray:
    """Whether another row of the same shingle has a size that this row's position still allows.

    The first and the last shingle may go on in other batches; their rows are kept.
    """
    group = np.cumsum(np.append(True, x[0, 1:] != x[0, :-1])[: x.shape[1]])
    size, most = x[1], (5 * x[1] - 9 * x[3]) // 4
    keys, i = group * (1 << 40) + size, np.arange(len(size))
    j = np.searchsorted(keys, group * (1 << 40) + most, "right") - 1
    j = np.where(j == i, i - 1, j)
    return (group == 1) | (group == group[-1]) | (j >= 0) & (group[j] == group) & (100 * size[j] >= 80 * size)


def sharing_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by shingle, size and class: those whose shingle also leads another class of fitting size."""
    held = None  # the last row, until its successor is known
    for batch in batches:
        x = np.stack([c.to_numpy() for c in batch.columns])
        x = x if held is None else np.concatenate([held[0], x], axis=1)
        x = x[:, np.append(True, (x[:3, 1:] != x[:3, :-1]).any(axis=0))[: x.shape[1]]]
        if not x.shape[1]:
            continue
        fits = np.append(False, (x[0, 1:] == x[0, :-1]) & (100 * x[1, :-1] >= 80 * x[1, 1:]))
        fits[0] = held is not None and held[1]
        useful = (fits | np.append(fits[1:], False)) & has_partner(x)
        held = x[:, -1:], fits[-1]
        yield pa.record_batch([pa.array(c) for c in x[:, :-1][:, useful[:-1]]], batch.schema.names)
    if held is not None and held[1]:
        yield pa.record_batch([pa.array(c) for c in held[0]], ["shingle", "size", "class", "position"])


def fragments(frequent: np.ndarray):
    """Each text's set, cut at fixed places of the global order; the frequent shingles at its end are the last fragment."""
    cuts = np.array([k * (2**64 // (FRAGMENTS - 1)) for k in range(1, FRAGMENTS - 1)], np.uint64)

    def run(texts: pa.Array) -> pa.Array:
        values, first = distinct_shingles(texts)
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        part = np.searchsorted(cuts, values, "right")
        if len(frequent):
            part[frequent[np.minimum(np.searchsorted(frequent, values), len(frequent) - 1)] == values] = FRAGMENTS - 1
        place = text * FRAGMENTS + part
        order = np.argsort(place, kind="stable")
        ends = np.searchsorted(place[order], np.arange((len(first) - 1) * FRAGMENTS + 1)).astype(np.int32)
        inner = pa.ListArray.from_arrays(pa.array(ends), pa.array(values[order].view(np.int64)))
        return pa.ListArray.from_arrays(pa.array(np.arange(0, len(ends), FRAGMENTS, dtype=np.int32)), inner)

    return run


def segments(texts: DataFrame, classes: DataFrame, pairs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Every fragment of every class in ``pairs`` as a row of its own, from the text of the class's first document."""
    named = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    chosen = saved(classes.join(named, "class").select("class", F.col("first.doc").alias("of"), F.col("first.body").alias("in")), "compared-classes")
    found = texts.join(broadcast_if_small(chosen), F.expr("doc <=> of AND body = in"))
    cut = F.arrow_udf(fragments(frequent), "array<array<long>>")("text")
    sets = saved(found.select("class", F.posexplode(cut).alias("fragment", "shingles")), "shingle-fragments")
    # Only rows that repeat both id and text give a class twice.
    return sets if sets.count() == FRAGMENTS * chosen.count() else saved(sets.dropDuplicates(["class", "fragment"]), "shingle-fragments")


def linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those candidate pairs (``a``, ``b``, with the sizes of their sets) that overlap by 80 %.

    One fragment after another, counts are summed per pair; a pair whose remaining
    fragments can't make up for what it lacks is not followed further. Pairs that
    merely share a passage end early, since frequent shingles come last.
    """
    left = pairs.select("*", F.lit(0).alias("common"), F.col("size_a").alias("rest_a"), F.col("size_b").alias("rest_b"))
    for k in range(FRAGMENTS):
        left = broadcast_if_small(saved(left, "pairs-left") if k else left)
        part = sets.where(F.col("fragment") == k)
        first = part.toDF("a", "fragment", "in_a").join(left, "a")
        second = part.toDF("b", "fragment", "in_b").join(left.select("a", "b"), "b")
        met = first.drop("fragment").join(second.drop("fragment"), ["a", "b"])
        summed = met.select("a", "b", "size_a", "size_b", (F.col("common") + F.size(F.array_intersect("in_a", "in_b"))).alias("common"), (F.col("rest_a") - F.size("in_a")).alias("rest_a"), (F.col("rest_b") - F.size("in_b")).alias("rest_b"))
        left = summed.where("9 * (common + least(rest_a, rest_b)) >= 4 * (size_a + size_b)")
    return left.select("a", "b")


#: What is known of a class under one of its leading shingles.
GROUPED = ["shingle", "class", "size", "position", "weight"]


def different_groups(shared: DataFrame) -> DataFrame:
    """One leading shingle for each set of classes that share several; ``weight`` is how many a class shares in all.

    In the global order the earliest of them stands first in every class, so it allows whatever a later one does.
    """
    who = shared.groupBy("shingle").agg(F.bit_xor(F.xxhash64("class")).alias("h"), F.bit_xor(F.xxhash64("class", F.lit(1))).alias("i"), F.count("*").alias("n"), F.min("position").alias("at"))
    once = who.where("n > 1").groupBy("h", "i", "n").agg(F.min(F.struct("at", "shingle")).alias("first"), F.count("*").alias("times"))
    kept = shared.join(once.select(F.col("first.shingle").alias("shingle"), "times"), "shingle")
    return kept.withColumn("weight", F.sum("times").over(Window.partitionBy("class"))).select(*GROUPED)


def merged_roots(roots: DataFrame, links: DataFrame) -> DataFrame:
    """The components after some more links: only the roots of the old ones are connected anew."""
    of = lambda end: roots.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}"))
    ends = links.join(of("a"), "a", "left").join(of("b"), "b", "left")
    new = components(ends.select(F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b")))
    moved = roots.join(new.toDF("root", "new"), "root", "left").select("node", F.coalesce("new", "root").alias("root"))
    return saved(moved.unionByName(new.join(roots, "node", "left_anti")), "component-roots")


#: Whether two sets can still overlap by 80 % if this is the first leading shingle that they share.
FITS = "9 * least(size - position, size_x - position_x) >= 4 * (size + size_x)"


def grouped_by_root(shared: DataFrame, roots: DataFrame) -> DataFrame:
    """The rows of shingles that lead several components; ``main`` is the largest of them, ``hub`` its most central class.

    A class is central if it shares many of its leading shingles: an original is more central than its edited copies.
    """
    tagged = shared.select(*GROUPED).join(roots, F.col("class") == F.col("node"), "left").withColumn("root", F.coalesce("root", "class")).drop("node")
    each = tagged.groupBy("shingle", "root").agg(F.count("*").alias("n"), F.max(F.struct("weight", "class", "size", "position")).alias("hub"))
    main = each.groupBy("shingle").agg(F.max(F.struct("n", "hub", "root")).alias("main"), F.sum("n").alias("members"), F.count("*").alias("roots")).where("roots > 1")
    return tagged.join(main.select("shingle", F.col("main.root").alias("main"), F.col("main.hub").alias("hub"), "members"), "shingle")


def distinct_pairs(met: DataFrame) -> DataFrame:
    """Each pair of the classes ``class`` and ``x`` once, the larger number as ``a``, with the sizes of both sets."""
    ends = met.select(*(f(F.struct("class", "size"), F.struct(F.col("x").alias("class"), F.col("size_x").alias("size"))).alias(end) for f, end in ((F.greatest, "a"), (F.least, "b"))))
    return ends.select(F.col("a.class").alias("a"), F.col("b.class").alias("b"), F.col("a.size").alias("size_a"), F.col("b.size").alias("size_b")).distinct()


def hub_pairs(groups: DataFrame) -> DataFrame:
    """Every class outside its shingle's main component, with that component's hub."""
    outside = groups.where("root <> main").withColumns({"x": F.col("hub.class"), "size_x": F.col("hub.size"), "position_x": F.col("hub.position")})
    return distinct_pairs(outside.where(FITS))


def unconnected_pairs(groups: DataFrame, partners: int | None = None) -> DataFrame:
    """Pairs of classes that share a leading shingle and are not connected yet: all of them, or about ``partners`` per class and shingle.

    Classes outside the main component are joined with all others, so a group
    that is connected but for a few members gives few pairs. Partners are taken by
    dealing a shingle's classes into slots of that size.
    """
    slots = F.lit(1).cast("long") if partners is None else F.greatest(F.lit(1), F.expr(f"members div {partners}"))
    slot = lambda *of: F.pmod(F.xxhash64("class", *of), slots)
    outside = groups.where("root <> main").select("shingle", slot("shingle").alias("slot"), F.col("class").alias("x"), F.col("size").alias("size_x"), F.col("position").alias("position_x"), F.col("root").alias("root_x"))
    met = outside.join(groups.withColumn("slot", slot()), ["shingle", "slot"]).where(f"root <> root_x AND (root = main OR x < class) AND {FITS}")
    return distinct_pairs(met)


#: A class outside its group's main component is compared with so many others at first, then with this many times more.
PARTNERS, MORE_PARTNERS = 32, 8
#: All unconnected pairs are compared once there are at most so many per row that the comparison began with.
FEW_PAIRS = 4


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc``, ``body``, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    ``component_body`` tells which of the texts with that id it is.
    """
    spark = text_session(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.xxhash64(text_col).alias("body"), F.col(text_col).alias("text"))
    both = saved(texts.mapInArrow(summarised, "doc long, body long, class long, size long, shingle long"), "shingle-sets")
    documents = both.where("shingle IS NULL").drop("shingle")
    top = both.where("shingle IS NOT NULL").groupBy("shingle").agg(F.sum("size").alias("n")).orderBy(F.desc("n"), "shingle").limit(FREQUENT).toArrow()
    frequent, ranks = top["shingle"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(frequent)
    frequent, ranks = frequent[order], ranks[order]

    leads = texts.mapInArrow(leading_shingles(frequent, ranks), LEADS)
    ordered = leads.repartition("shingle").sortWithinPartitions("shingle", "size", "class")
    shared = saved(different_groups(saved(ordered.mapInArrow(sharing_classes, LEADS), "shared-shingles")), "shared-groups")

    first = F.min(F.struct(F.col("doc").isNull().alias("nameless"), "doc", "body"))
    classes = saved(documents.groupBy("class").agg(first.alias("first")), "classes")

    roots = spark.createDataFrame([], "node long, root long")
    tried, partners, complete, groups, rows = None, 0, False, shared, 0
    while not complete:
        # Components only grow, so a shingle whose classes are connected or all compared is settled for good.
        groups = saved(grouped_by_root(groups, roots), "unconnected-groups")
        outside = groups.groupBy("shingle").agg((F.count_if(F.expr("root <> main")) * F.first("members")).cast("double").alias("pairs"), F.first("members").alias("members"))
        possible, rows_left, largest = outside.agg(*(F.coalesce(x, F.lit(0)) for x in (F.sum("pairs"), F.sum("members"), F.max("members")))).first()
        if not rows_left:
            break
        rows = rows or rows_left
        if not partners:
            pairs, settled = hub_pairs(groups), 2
        else:
            complete = possible <= FEW_PAIRS * rows or partners >= largest
            pairs, settled = unconnected_pairs(groups, None if complete else partners), 2 * partners - 1
        pairs = saved(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"), "candidate-pairs")
        tried = pairs if tried is None else tried.unionByName(pairs)
        if not pairs.isEmpty():
            links = saved(linked(pairs, segments(texts, classes, pairs, frequent)), "near-links")
            roots = roots if links.isEmpty() else merged_roots(roots, links)
        groups = groups.where(F.col("members") > settled)
        partners = partners * MORE_PARTNERS or PARTNERS

    classes = classes.join(roots, F.col("class") == F.col("node"), "left").select("class", "first", F.coalesce("root", "class").alias("root"))
    least = classes.groupBy("root").agg(F.min("first").alias("least"))
    group = classes.where("class <> 0").join(least, "root").select("class", "least")
    least = {"component_id": F.coalesce("least.doc", "doc"), "component_body": F.coalesce("least.body", "body")}
    return documents.join(group, "class", "left").select("doc", "body", F.col("size").alias("n_shingles"), *(v.alias(k) for k, v in least.items()))


def near_duplicate_components_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of near copies, named by the group's smallest document id."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select(F.col("doc").alias("doc_id"), "n_shingles", "component_id")
