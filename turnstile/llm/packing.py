"""Best-fit packing of token sequences under several capacities at once.

Every piece demands tokens, one place in the document count, and attention cost (its
length squared). All three follow from its length, so the plan is made for counts of
lengths: a table no longer than the sequence length, however many pieces there are. The
pieces then look up their place by their rank among pieces of equal length.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.batches import map_texts, slices
from turnstile.llm.subwords import tokenizer_file
from turnstile.session import materialize

#: Pieces of one length ranked together, on average at most.
RANKED_TOGETHER = 100_000


@dataclass(frozen=True)
class Capacity:
    """What one packed sequence can hold. The attention cost of a document is its length
    squared. ``weights`` rate the three capacities when bins are compared."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.1, 0.1)


@dataclass
class _Bins:
    """Bins with equal contents: residual capacities, their number, and the contents as
    (length, pieces of it, offset of the first)."""

    left: tuple[int, int, int]
    count: int
    held: list[tuple[int, int, int]] = field(default_factory=list)


def _fits(left: tuple[int, int, int], length: int) -> int:
    return min(left[0] // length, left[1], left[2] // (length * length)) if length else left[1]


def _put(bins: _Bins, length: int, pieces: int, count: int, capacity: Capacity) -> _Bins:
    tokens, documents, attention = bins.left
    offset = capacity.tokens - tokens
    left = (tokens - pieces * length, documents - pieces, attention - pieces * length * length)
    return _Bins(left, count, [*bins.held, (length, pieces, offset)])


def plan_packing(lengths: dict[int, int], capacity: Capacity, rule: str = "norm") -> list[_Bins]:
    """Pack ``lengths`` (length: number of pieces), longest first, each into the open bins
    that suit it best. ``rule`` ``norm`` takes the bin with the smallest weighted norm of
    what would be left; ``dot`` the one whose residual has the largest weighted product
    with the demand, relative to the residual's size. New bins open when none fits."""
    full = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    weights = np.array(capacity.weights)
    done: list[_Bins] = []
    open_bins: list[_Bins] = []
    for length in sorted(lengths, reverse=True):
        left_over = lengths[length]
        need = np.array([length, 1, length * length], float) / full
        while left_over:
            left = np.array([b.left for b in open_bins], float).reshape(-1, 3) / full
            fits = (left >= need - 1e-12).all(1) if len(left) else np.zeros(0, bool)
            if not fits.any():
                break
            if rule == "norm":
                cost = ((left - need) ** 2 * weights).sum(1)
            else:
                cost = -(left * need * weights).sum(1) / np.maximum(1e-12, (left**2 * weights).sum(1))
            best = int(np.where(fits, cost, np.inf).argmin())
            chosen = open_bins[best]
            each = max(1, min(_fits(chosen.left, length), left_over // chosen.count))
            used = min(chosen.count, left_over // each)
            if used < chosen.count:
                open_bins.append(_Bins(chosen.left, chosen.count - used, chosen.held))
            open_bins[best] = _put(chosen, length, each, used, capacity)
            left_over -= each * used
        empty = _Bins((capacity.tokens, capacity.documents, capacity.attention), 0)
        each = _fits(empty.left, length)
        if left_over and not each:
            raise ValueError(f"a piece of {length} tokens exceeds the capacity of a sequence")
        if left_over >= each:
            open_bins.append(_put(empty, length, each, left_over // each if each else 0, capacity))
        if each and left_over % each:
            open_bins.append(_put(empty, length, left_over % each, 1, capacity))
        shortest = min(lengths)
        done += [b for b in open_bins if not _fits(b.left, shortest)]
        open_bins = [b for b in open_bins if _fits(b.left, shortest)]
    return done + open_bins


def pack_pieces(pieces: DataFrame, key: list[str], capacity: Capacity = Capacity(), rule: str = "norm") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each lies in a packed sequence.

    Needs a positive ``length`` no larger than the capacity; ``key`` orders pieces of equal
    length. Every piece is packed once, sequences have no gaps, and no capacity is
    exceeded. Pieces of a null length have no place: both new columns are null. Columns of the
    same names are replaced. An empty table gives an empty result.
    """
    every = materialize(pieces.drop("sequence_id", "offset"))
    pieces = every.where("length is not null")
    spark = pieces.sparkSession
    parts = max(16, pieces.count() // RANKED_TOGETHER)
    pieces = pieces.withColumn("_part", F.pmod(F.xxhash64(*key), F.lit(parts)))
    counts = materialize(pieces.groupBy("length", "_part").agg(F.count("*").alias("_n")))
    lengths = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    slots, base, taken = [], 0, dict.fromkeys(lengths, 0)
    for bins in plan_packing(lengths, capacity, rule):
        for length, each, offset in bins.held:
            slots.append((length, taken[length], taken[length] + each * bins.count, each, base, offset))
            taken[length] += each * bins.count
        base += bins.count
    # Two or so rows for each length: bounded by the capacity, not by the data.
    plan = spark.createDataFrame(slots, "length long, _from long, _to long, _each long, _base long, _first long")
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.withColumn("_earlier", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    rank = F.row_number().over(Window.partitionBy("length", "_part").orderBy(*key)) - 1
    placed = (
        pieces.withColumn("_rank", rank)
        .join(earlier, ["length", "_part"])
        .withColumn("_rank", F.col("_rank") + F.col("_earlier"))
        .join(F.broadcast(plan), "length")
        .where("_rank >= _from and _rank < _to")
        .withColumn("_slot", F.col("_rank") - F.col("_from"))
        .withColumn("sequence_id", F.expr("_base + _slot div _each"))
        .withColumn("offset", F.expr("_first + (_slot % _each) * length"))
    )
    nowhere = every.where("length is null").withColumns({c: F.lit(None).cast("long") for c in ("sequence_id", "offset")})
    return placed.select(*every.columns, "sequence_id", "offset").unionByName(nowhere)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, longest: int) -> DataFrame:
    """The documents' ids followed by ``end_id``, cut into pieces.

    ``doc_id``, ``piece`` (from 0), ``start`` (ids before it), ``length`` and ``ids``
    (little-endian unsigned 32-bit). Only documents over ``longest`` ids are cut, into
    pieces of that length; the first piece takes the remainder. A null text is an empty
    one: its only id is the end id.
    """

    def cut(batches):
        encoder = tokenizer_file(tokenizer)
        for part, texts in slices(batches, "text", 1_000_000):
            rows = []
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(texts)):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                edges = [0, *range((len(ids) - 1) % longest + 1, len(ids) + 1, longest)]
                for piece, (lo, hi) in enumerate(zip(edges, edges[1:])):
                    rows.append((doc_id, piece, lo, hi - lo, ids[lo:hi].tobytes()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).transform(
        map_texts, cut, "doc_id long, piece int, start long, length long, ids binary"
    )
