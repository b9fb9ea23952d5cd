"""Draws the documents that look most like a target collection.

Words fall into hash buckets. A bucket's gain is the log ratio of its share of the target
to its share of the documents, and a document's weight is the sum of its words' gains.
Each weight gets a repeatable Gumbel noise, so the highest scores are a draw without
replacement in proportion to the weights' exponentials.

The cutoff is found without sorting all scores. A quantile sketch brackets it, exact
counts outside the bracket confirm or widen it, and only the scores inside are ordered.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.shards import sorted_shards
from turnstile.session import materialize

#: A word: digits, the letters a-z and everything outside ASCII, as UTF-8 bytes.
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_GAP = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
#: Bytes of a text split into words at a time, and distinct features remembered by a task.
WINDOW, REMEMBERED = 1 << 20, 1 << 20
#: Rank error of the first bracket, as a share of the rows. Each failed check makes it 8 times as wide.
BRACKET = 0.001


def features(text: bytes | None, longest: int) -> Iterator[list[bytes]]:
    """Lists that together hold all runs of 1 to ``longest`` words of a text, with A-Z in
    lower case, each run once for every place it stands at."""
    text, at, carried = text or b"", 0, []
    while at < len(text):
        gap = _GAP.search(text, at + WINDOW)
        end = gap.start() if gap else len(text)
        words = carried + _WORD.findall(text[at:end].lower())
        found = words[len(carried) :]
        for n in range(2, longest + 1):
            first = max(0, len(carried) - n + 1)
            found += [b" ".join(words[i : i + n]) for i in range(first, len(words) - n + 1)]
        yield found
        carried, at = words[max(0, len(words) - longest + 1) :] if longest > 1 else [], end


def _bucket_counts(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches):
        total, held = np.zeros(buckets, np.int64), Counter()

        def flush():
            at = np.fromiter((crc32(f) % buckets for f in held), np.int64, len(held))
            np.add.at(total, at, np.fromiter(held.values(), np.int64, len(held)))
            held.clear()

        for batch in batches:
            for text in batch.column("text"):
                for found in features(text.as_py(), longest):
                    held.update(found)
                    if len(held) > REMEMBERED:
                        flush()
        flush()
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for row in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most one row a bucket
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int = 10_000, longest: int = 1) -> list[int]:
    """Thousandths of the log ratio of each bucket's smoothed share of the target texts to
    its share of all documents."""
    source, wanted = (_bucket_counts(texts, buckets, longest).tolist() for texts in (docs, target))
    s_all, t_all = sum(source) + buckets, sum(wanted) + buckets
    return [math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(source, wanted)]


class _Gains(dict):
    """The gain of a feature, remembered by its bytes."""

    def __init__(self, gains: list[int]):
        self.gains = gains

    def __missing__(self, feature: bytes) -> int:
        self[feature] = gain = self.gains[crc32(feature) % len(self.gains)]
        return gain


def score_documents(docs: DataFrame, gains: list[int], seed: int, longest: int = 1) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def score(batches):
        known = _Gains(shared.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = n = weight = 0
                for found in features(text.as_py(), longest):
                    n += len(found)
                    weight += sum(map(known.__getitem__, found))
                    if longest > 1:
                        words += sum(b" " not in f for f in found)
                    if len(known) > REMEMBERED:
                        known.clear()
                drawn = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
                noise = math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))
                rows.append((doc_id, words if longest > 1 else n, n, weight, weight + noise))
            if rows:
                cells = [pa.array(c, pa.int64()) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays(cells, ["doc_id", "n_words", "n_features", "weight", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(score, "doc_id long, n_words long, n_features long, weight long, score long")


def _cutoff(scored: DataFrame, wanted: int, n: int, bracket: float) -> tuple[int, int | None]:
    """The score and id of the row at rank ``wanted`` of ``n``, highest scores first."""
    margin = bracket
    while True:
        share = 1 - wanted / n
        ends = [max(0.0, share - margin), min(1.0, share + margin)]
        low, high = scored.agg(F.percentile_approx("score", ends, math.ceil(2 / bracket)).alias("q")).first()["q"]
        above, inside = scored.agg(
            F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))
        ).first()
        if above < wanted <= above + inside:
            break
        margin *= 8
    shards = sorted_shards(scored.where(F.col("score").between(low, high)), F.desc("score"), F.asc("doc_id"))
    for row in sorted(shards.groupBy("shard").count().collect()):
        if above + row["count"] >= wanted:
            place = wanted - above - 1
            found = shards.where(F.col("shard") == row["shard"]).orderBy(F.desc("score"), "doc_id").offset(place).first()
            return found["score"], found["doc_id"]
        above += row["count"]
    raise ValueError("the cutoff is outside its bracket")


def draw_highest(scored: DataFrame, eligible: str, share: tuple[int, int], bracket: float = BRACKET) -> DataFrame:
    """``scored`` with ``rank``, 1, 2, 3 and so on for the ``share`` (numerator, denominator)
    of the ``eligible`` rows with the highest ``score`` and null for the rest. Ties go to the
    smaller ``doc_id``, a null one first."""
    scored = materialize(scored.withColumn("_may", F.coalesce(F.expr(eligible), F.lit(False))))
    n = scored.where("_may").count()
    wanted = share[0] * n // share[1]
    if not wanted:
        return scored.drop("_may").withColumn("rank", F.lit(None).cast("long"))
    score, doc_id = _cutoff(scored.where("_may"), wanted, n, bracket)
    upto = F.col("doc_id").isNull() if doc_id is None else F.col("doc_id").isNull() | (F.col("doc_id") <= doc_id)
    taken = F.col("_may") & ((F.col("score") > score) | ((F.col("score") == score) & upto))
    drawn = sorted_shards(scored.where(taken).drop("_may"), F.desc("score"), F.asc("doc_id"))
    sizes = sorted(drawn.groupBy("shard").count().collect())
    before = dict(zip((r["shard"] for r in sizes), accumulate((r["count"] for r in sizes), initial=0)))

    def number(batches):
        at = None
        for batch in batches:
            if batch.num_rows:
                at = before[batch.column("shard")[0].as_py()] if at is None else at
                # Rows equal to the last one drawn may lie beyond the wanted number.
                ranks = np.arange(at + 1, at + batch.num_rows + 1)
                at += batch.num_rows
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array(ranks, mask=ranks > wanted)], [*batch.schema.names[:-1], "rank"]
                )

    fields = ", ".join(f"`{name}` {kind}" for name, kind in drawn.drop("shard").dtypes)
    ranked = drawn.mapInArrow(number, f"{fields}, rank long")
    return scored.where(~taken).drop("_may").withColumn("rank", F.lit(None).cast("long")).unionByName(ranked)


def resample(
    docs: DataFrame,
    target: DataFrame,
    share: tuple[int, int] = (10, 100),
    least_words: int = 20,
    seed: int = 2024,
    buckets: int = 10_000,
    longest: int = 1,
) -> DataFrame:
    """Every document with its ``n_words``, ``n_features``, ``weight``, ``score`` and, if
    drawn, its ``rank``.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``; other columns are
    ignored. ``share`` of the documents with at least ``least_words`` words are drawn. A
    null or empty text has no features and weighs 0. Repeated rows keep a row each and
    score alike. A null ``doc_id`` is an empty one for the noise. With an empty target all
    gains only reflect how common a bucket is; empty documents give an empty result.
    """
    gains = bucket_gains(docs, target, buckets, longest)
    return draw_highest(score_documents(docs, gains, seed, longest), f"n_words >= {least_words}", share)
