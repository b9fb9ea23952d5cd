"""Size-aware Jaccard join of shingle sets.

Documents link when their sets of word shingles reach a Jaccard similarity. Equal sets
are one node, so copies cost nothing. The rest are joined by size:

- small sets enumerate their fixed-size subsets. Two small sets are similar exactly when
  they share a subset large enough for both sizes, so no set is compared again, and each
  subset's list is a star around its smallest set;
- large sets scan inverted lists of their rarest shingles. Each list is compared with its
  most central set (the pivot) first. Sets far from it are told apart by sketches, counts
  of shingles per hash bucket that differ no more than the sets do. Sets near it are
  compared by their differences from it, which are short; in long lists only those that
  share a difference can be similar, so a very large group of near copies never forms all
  of its pairs. Whole sets are read only for pairs that the sketches leave open.

The size that separates the two ways is the one with the lower estimated row count.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.batches import map_texts, slices
from turnstile.llm.components import connected_components
from turnstile.llm.words import WINDOW, mix, shingle_sets
from turnstile.session import materialize

#: Shingles ranked by frequency at most. The ranking only orders the inverted lists; any
#: order gives the same links, so the bound never changes a result.
RANKED_SHINGLES = 100_000
#: Lists up to this length compare all pairs that their pivot leaves open.
SHORT_LIST = 32
#: Hash buckets of a sketch.
SKETCH = 128
#: Sets sent to every executor as one filter at most; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def _stored(df: DataFrame) -> DataFrame:
    """``df``, written once. The shuffle files behind earlier steps are of no more use, but
    Spark keeps them until the driver lets go of their plans, in Python and in the JVM."""
    spark, stored = df.sparkSession, materialize(df)
    del df
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    return stored


def _batches(batches: Iterator[pa.RecordBatch], width: int):
    """Slices of the batches with their shingle sets."""
    for part, texts in slices(batches, "text", WINDOW):
        yield part, shingle_sets(texts, width)


def _frequent_shingles(texts: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that most documents hold, with their counts, sorted by hash."""

    def count(batches):
        held, n = [], 0

        def flush():
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts > 3
            return pa.RecordBatch.from_arrays(
                [pa.array(values[often].view(np.int64)), pa.array(counts[often].astype(np.int64))], ["shingle", "n"]
            )

        for _, sets in _batches(batches, width):
            held += sets
            n += sum(map(len, sets))
            if n > 2_000_000:
                yield flush()
                held, n = [], 0
        if held:
            yield flush()

    top = (
        texts.select("text")
        .transform(map_texts, count, "shingle long, n long")
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "shingle")
        .limit(RANKED_SHINGLES)
        .toPandas()
    )
    values = top["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(values)
    return values[order], top["n"].to_numpy(np.int64)[order]


def _node(shingles: np.ndarray) -> int:
    """One 64-bit value for a set, whatever the order of its shingles."""
    total = (int(shingles.sum(dtype=np.uint64)) * 31 + len(shingles)) % (1 << 64)
    return int(mix(np.array([total], np.uint64)).view(np.int64)[0])


def _prefix(n: int, num: int, den: int) -> int:
    """How many of a set's first shingles hold one that any similar set also holds."""
    return n - -(-num * n // den) + 1


def _signatures(docs: DataFrame, width: int, num: int, den: int, keep: int) -> DataFrame:
    """Per document: set size, the set's hash as its node, and the shingles to index,
    rarest first (all of them below ``keep`` shingles, else the prefix), and its sketch."""
    sc = docs.sparkSession.sparkContext
    ranked = sc.broadcast(_frequent_shingles(docs, width))

    def sign(batches):
        values, counts = ranked.value
        for part, sets in _batches(batches, width):
            sizes = np.array([len(s) for s in sets], np.int64)
            flat = np.concatenate(sets)
            if len(values):
                at = np.minimum(np.searchsorted(values, flat), len(values) - 1)
                rank = np.where(values[at] == flat, counts[at], 0)
            else:
                rank = np.zeros(len(flat), np.int64)
            nodes, keys, sketches, lo = [], [], [], 0
            for n in sizes:
                s, r = flat[lo : lo + n], rank[lo : lo + n]
                sketches.append(np.bincount((s >> np.uint64(57)).astype(np.int64), minlength=SKETCH).astype(np.int32))
                lo += n
                nodes.append(_node(s))
                first = n if n < keep else _prefix(int(n), num, den)
                if r.any():
                    s = s[np.argsort(r, kind="stable")]
                keys.append(s[:first].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(sizes),
                    pa.array(nodes, pa.int64()),
                    pa.array(keys, pa.list_(pa.int64())),
                    pa.array(sketches, pa.list_(pa.int32())),
                ],
                ["doc_id", "n", "node", "keys", "sketch"],
            )

    return docs.select("doc_id", "text").transform(
        map_texts, sign, "doc_id long, n long, node long, keys array<long>, sketch array<int>"
    )


def _subset_links(small: DataFrame, num: int, den: int) -> DataFrame:
    """Links between small sets, by the subsets that remain after dropping as many
    shingles as the similarity allows."""

    def enumerate_subsets(batches):
        for batch in batches:
            out = []
            for node, n, keys in zip(*(batch.column(c).to_pylist() for c in ("node", "n", "keys"))):
                total = sum(keys)
                for drop in range(n - -(-num * n // den) + 1):
                    for gone in combinations(keys, drop):
                        out.append(((total - sum(gone)) % (1 << 64), n - drop, node, n))
                if len(out) > 200_000:
                    yield _subset_batch(out)
                    out = []
            if out:
                yield _subset_batch(out)

    rows = small.select("node", "n", "keys").mapInArrow(
        enumerate_subsets, "subset long, shared long, node long, n long"
    )
    hub = rows.groupBy("subset", "shared").agg(F.min(F.struct("n", "node")).alias("hub"), F.max("node").alias("top"), F.min("node").alias("low"))
    hub = hub.where("top > low").drop("top", "low")
    # |A| + |B| <= shared * (1 + den / num) says that the shared subset is large enough.
    fits = (F.col("n") + F.col("hub.n")) * num <= F.col("shared") * (num + den)
    return (
        rows.join(hub, ["subset", "shared"])
        .where(fits & (F.col("node") != F.col("hub.node")))
        .select(F.col("node").alias("u"), F.col("hub.node").alias("v"))
    )


def _subset_batch(rows: list[tuple]) -> pa.RecordBatch:
    subset, shared, node, n = map(list, zip(*rows))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(mix(np.array(subset, np.uint64)).view(np.int64)),
            pa.array(shared, pa.int64()),
            pa.array(node, pa.int64()),
            pa.array(n, pa.int64()),
        ],
        ["subset", "shared", "node", "n"],
    )


def _shared_lists(index: DataFrame) -> DataFrame:
    """``(key, node, n, at)`` of the inverted lists that hold two or more nodes, with the
    key's place among the node's shingles."""
    rows = index.select(F.posexplode("keys").alias("at", "key"), "node", "n")
    shared = rows.groupBy("key").agg(F.min("node").alias("lo"), F.max("node").alias("hi")).where("lo < hi")
    return rows.join(shared.select("key"), "key").distinct()


def _boundary(small: DataFrame, num: int, den: int) -> int:
    """The set size from which inverted lists are scanned instead of subsets enumerated:
    of the sizes at which one more shingle may be dropped, the one with fewer rows."""
    steps = [math.ceil(den * i / (den - num)) for i in (1, 2, 3)]
    part = F.when(F.col("n") < steps[1], 1).otherwise(2)
    subsets = F.when(part == 1, F.col("n") + 1).otherwise(F.col("n") * (F.col("n") + 1) / 2 + 1)
    sets = small.where(F.col("n") >= steps[0]).withColumn("part", part)
    enumerated = {r["part"]: r["rows"] for r in sets.groupBy("part").agg(F.sum(subsets).alias("rows")).collect()}
    keys = F.slice("keys", 1, (F.col("n") - F.ceil(F.col("n") * num / den) + 1).cast("int"))
    scanned = {
        r["part"]: r["rows"]
        for r in sets.select("part", F.explode(keys).alias("key"))
        .groupBy("part", "key")
        .count()
        .groupBy("part")
        .agg(F.sum(F.col("count") * F.col("count")).alias("rows"))
        .collect()
    }
    size = steps[0]
    for part_no in (1, 2):
        if enumerated.get(part_no, 0) > scanned.get(part_no, 0):
            break
        size = steps[part_no]
    return size


def _elements(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``(node, elements)`` of the ``wanted`` sets, each read again from one text."""
    ids, nodes = wanted.select(F.col("doc_id").alias("id")).distinct(), wanted.select("node")
    if wanted.count() <= BROADCAST_IDS:
        ids, nodes = F.broadcast(ids), F.broadcast(nodes)
    texts = docs.join(ids, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")

    def sets(batches):
        for _, found in _batches(batches, width):
            yield pa.RecordBatch.from_arrays(
                [pa.array([_node(s) for s in found], pa.int64()), pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))],
                ["node", "elements"],
            )

    found = map_texts(texts, sets, "node long, elements array<long>")
    found = _stored(found.join(nodes, "node", "left_semi"))
    # Only documents that share an id can give a set twice.
    return found if found.count() == wanted.count() else _stored(found.dropDuplicates(["node"]))


def _list_links(docs: DataFrame, signatures: DataFrame, index: DataFrame, width: int, num: int, den: int) -> DataFrame:
    """Links between sets of which one at least is large, by their inverted lists."""

    # sizes a, b and a difference d: similar exactly if d * (den + num) <= (a + b) * (den - num)
    def similar(d, total):
        return d * (den + num) <= total * (den - num)

    def sent(rows: DataFrame) -> DataFrame:
        """Stored ``rows``, sent to every executor if they are few: the other side of a join
        then stays where it is."""
        return F.broadcast(rows) if rows.count() <= BROADCAST_IDS else rows

    def sketched(pairs: DataFrame, a: str, b: str) -> DataFrame:
        """``pairs`` with the sketches of both nodes."""
        left = sets.select(F.col("node").alias(a), F.col("sketch").alias("a_sketch"))
        right = sets.select(F.col("node").alias(b), F.col("sketch").alias("b_sketch"))
        return left.join(sent(_stored(pairs)), a).join(right, b)

    gap = F.aggregate(F.zip_with("a_sketch", "b_sketch", lambda x, y: F.abs(x - y)), F.lit(0), lambda t, x: t + x)

    lists = _stored(_shared_lists(index))
    sets = _stored(
        signatures.join(lists.select("node").distinct(), "node", "left_semi")
        .select("node", "doc_id", "sketch")
        .dropDuplicates(["node"])
    )
    # A set whose indexed shingles are mostly shared lies near the middle of its group.
    central = lists.groupBy("node").agg((F.first("n") * (den - num) - F.count("*") * den).alias("odd"))
    pivots = (
        lists.join(sent(_stored(central)), "node")
        .groupBy("key")
        .agg(F.min(F.struct("odd", "node", "n")).alias("pivot"), F.count("*").alias("length"))
        .select("key", F.col("pivot.node").alias("pivot"), F.col("pivot.n").alias("pivot_n"), "length")
    )
    listed = _stored(lists.join(pivots, "key"))
    star = listed.where("node != pivot").groupBy("node", "n", "pivot", "pivot_n").agg(F.max("length").alias("longest"))
    # In long lists, sets that may be similar to each other without being so to the pivot
    # are near it too. Most sets differ too much in size alone.
    slack, total = F.when(F.col("longest") > SHORT_LIST, 2).otherwise(1), F.col("n") + F.col("pivot_n")
    star = star.where(similar(F.abs(F.col("n") - F.col("pivot_n")) / slack, total))
    close = _stored(sketched(star, "node", "pivot").where(similar(gap / slack, total)).select("node", "pivot", "n", "pivot_n"))

    # A set far from the pivot is compared with the rest of its lists by sketches.
    members = listed.where("node != pivot")
    far = members.join(sent(close.select("node", "pivot")), ["node", "pivot"], "left_anti").select("key", "node", "n", "at")
    others = members.select("key", F.col("node").alias("other"), F.col("n").alias("other_n"), F.col("at").alias("other_at"))
    total = F.col("n") + F.col("other_n")
    # From the first shingle that two similar sets share on, both still have enough for all.
    enough = F.least(F.col("n") - F.col("at"), F.col("other_n") - F.col("other_at")) * (den + num) >= total * num
    apart = (
        far.join(others, "key")
        .where((F.col("node") != F.col("other")) & enough & similar(F.abs(F.col("n") - F.col("other_n")), total))
        .select(F.least("node", "other").alias("u"), F.greatest("node", "other").alias("v"), total.alias("total"))
        .distinct()
    )
    apart = _stored(sketched(apart, "u", "v").where(similar(gap, F.col("total"))).select("u", "v", "total"))

    named = [close.select(c) for c in ("node", "pivot")] + [apart.select("u"), apart.select("v")]
    read = named[0].union(named[1]).union(named[2]).union(named[3]).distinct()
    elements = _elements(docs, _stored(sets.drop("sketch").join(read, "node", "left_semi")), width)

    def compared(pairs: DataFrame, a: str, b: str) -> DataFrame:
        """``pairs`` with the shingles that only ``a`` has (``added``) and only ``b`` has
        (``gone``), and their number ``d``."""
        left = elements.select(F.col("node").alias(a), F.col("elements").alias("of_a")).join(sent(pairs), a)
        both = left.join(elements.select(F.col("node").alias(b), F.col("elements").alias("of_b")), b)
        both = both.withColumn("added", F.array_except("of_a", "of_b")).withColumn("gone", F.array_except("of_b", "of_a"))
        return both.drop("of_a", "of_b").withColumn("d", F.size("added") + F.size("gone"))

    measured = _stored(
        compared(close, "node", "pivot")
        .withColumn("linked", similar(F.col("d"), F.col("n") + F.col("pivot_n")))
        .select("pivot", "node", "n", "pivot_n", "d", "linked")
    )
    found = measured.where("linked").select(F.col("node").alias("u"), F.col("pivot").alias("v"))
    far_links = compared(apart, "u", "v").where(similar(F.col("d"), F.col("total"))).select("u", "v")
    found = _stored(found.unionByName(far_links))
    # Two sets near one pivot may be similar unless both are linked to it. Few of them are
    # compared in pairs; of many, only those that share a difference from the pivot, which
    # takes about as many rows a set as its size allows differences.
    open_pivots = measured.groupBy("pivot").agg(F.count("*").alias("sets"), F.min("linked").alias("all_linked"), F.first("pivot_n").alias("pivot_n"))
    many = F.col("sets") > F.greatest(F.lit(SHORT_LIST), 4 * F.col("pivot_n") * (den - num) / num)
    open_pivots = _stored(open_pivots.where("sets > 1 and not all_linked").select("pivot", many.alias("many")))
    slim = measured.join(sent(open_pivots), "pivot").select("pivot", "node", "n", "d", "linked", "many")
    most = F.floor(F.col("n") * (den - num) / num)  # the largest difference that a similar set can have

    def couples(rows: DataFrame, on: list[str]) -> DataFrame:
        """Pairs of rows that agree in ``on`` and may be similar. A shared difference counts
        only at a place (``at``) early enough for the number that both must share."""
        a = rows.select(*on, *[F.col(c).alias(f"a_{c}") for c in ("node", "n", "d", "linked", "at")])
        b = rows.select(*on, *[F.col(c).alias(f"b_{c}") for c in ("node", "n", "d", "linked", "at")])
        total = F.col("a_n") + F.col("b_n")
        allowed = F.floor(total * (den - num) / (den + num))
        need = F.greatest(F.lit(1), F.ceil((F.col("a_d") + F.col("b_d") - allowed) / 2))
        return (
            a.join(b, on)
            .where("a_node < b_node and not (a_linked and b_linked)")
            .where(similar(F.abs(F.col("a_d") - F.col("b_d")), total))
            .where((F.col("a_at") <= F.col("a_d") - need) & (F.col("b_at") <= F.col("b_d") - need))
            .select("pivot", "a_node", "b_node", total.alias("total"))
        )

    few = couples(slim.where("not many").withColumn("at", F.lit(-1)), ["pivot"])
    short_lists = listed.where(F.col("length") <= SHORT_LIST).select("key", "pivot", "node")
    short = couples(short_lists.join(slim.where("many"), ["pivot", "node"]).withColumn("at", F.lit(-1)), ["pivot", "key"])
    # In long lists, a similar pair that is not linked through the pivot shares part of its
    # differences from it. How much follows from the sizes of both differences, taken in
    # steps. Differences that few sets have come first, so edits of the pivot itself, which
    # all sets show, come last.
    long_lists = listed.where(F.col("length") > SHORT_LIST).select("pivot", "node").distinct()
    crowded = measured.join(sent(open_pivots.where("many")), "pivot", "left_semi").join(long_lists, ["pivot", "node"])
    crowded = _stored(compared(_stored(crowded.drop("d")), "node", "pivot"))
    parts = crowded.select("pivot", "node", F.explode(F.concat("added", "gone")).alias("part"))
    often = parts.groupBy("pivot", "part").agg(F.count("*").alias("often"))
    ranked = (
        parts.join(often, ["pivot", "part"])
        .groupBy("pivot", "node")
        .agg(F.array_sort(F.collect_list(F.struct("often", "part"))).alias("parts"))
    )
    step = F.greatest(F.lit(1), F.floor(F.col("pivot_n") * (den - num) / (4 * num)))
    wide = (
        crowded.join(ranked, ["pivot", "node"])
        .withColumn("step", step)
        .withColumn("own", F.floor(F.col("d") / F.col("step")))
        .withColumn("most", most)
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.greatest(F.lit(0), F.floor((F.col("d") - F.col("most")) / F.col("step"))),
                    F.floor((F.col("d") + F.col("most")) / F.col("step")),
                )
            ),
        )
        .withColumn("need", F.greatest(F.lit(1), F.ceil((F.col("d") + F.col("other") * F.col("step") - F.col("most")) / 2)))
        .where("need <= d")
        .select("*", F.posexplode(F.slice("parts.part", F.lit(1), (F.col("d") - F.col("need") + 1).cast("int"))).alias("at", "part"))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .select("pivot", "part", "low", "high", "node", "n", "d", "linked", "at")
    )
    open_parts = wide.groupBy("pivot", "part", "low", "high").agg(F.count("*").alias("c"), F.min("linked").alias("all_linked")).where("c > 1 and not all_linked")
    long = couples(wide.join(open_parts.drop("c", "all_linked"), ["pivot", "part", "low", "high"]), ["pivot", "part", "low", "high"])

    couple = [F.col("a_node").alias("u"), F.col("b_node").alias("v"), "total"]
    pairs = _stored(few.unionByName(short).unionByName(long).select(*couple).distinct())
    return found.unionByName(compared(pairs, "u", "v").where(similar(F.col("d"), F.col("total"))).select("u", "v"))


def similar_documents(docs: DataFrame, width: int = 5, similarity: tuple[int, int] = (80, 100)) -> DataFrame:
    """The group of similar documents that each document belongs to.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Two documents link
    when their sets of distinct ``width``-word shingles intersect in at least
    ``similarity`` (numerator, denominator) of their union. Returns one row per input row:
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    A text without words, or null, has no shingles and links with nothing; one with fewer
    words than ``width`` has its word sequence as its only shingle. Repeated rows keep a
    row each. A null ``doc_id`` takes part, and counts as no id when the smallest is
    chosen. An empty table gives an empty result.
    """
    num, den = (x // math.gcd(*similarity) for x in similarity)
    keep = math.ceil(3 * den / (den - num)) if num < den else 1
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signatures = _stored(_signatures(docs, width, num, den, keep))
    if num < den:
        small = signatures.where((F.col("n") > 0) & (F.col("n") < keep)).dropDuplicates(["node"])
        size = _boundary(small, num, den)
        prefix = (F.col("n") - F.ceil(F.col("n") * num / den) + 1).cast("int")
        index = signatures.where(F.col("n") >= math.ceil(size * num / den)).withColumn("keys", F.slice("keys", F.lit(1), prefix))
        links = _subset_links(small.where(F.col("n") < size), num, den).unionByName(
            _list_links(docs, signatures, index, width, num, den)
        )
        roots = connected_components(links)
    else:
        roots = signatures.select(F.col("node"), F.col("node").alias("root")).limit(0)
    nodes = (
        signatures.where("n > 0")
        .groupBy("node")
        .agg(F.min("doc_id").alias("first"))
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    lowest = nodes.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = nodes.join(lowest, "root").select("node", "component_id")
    return (
        signatures.join(labels, "node", "left")
        .select(
            "doc_id",
            F.col("n").alias("n_shingles"),
            F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        )
    )
