"""The tree of shared conversation beginnings.

A node stands for the first turns that some conversations have in common. Conversations
become paths of turn digests and are sorted by path over range partitions. The
conversations of a node are then neighbours, so a node lies in one shard unless the
boundary between two shards cuts through it. Those cut nodes are the skeleton: the tree
of the first and last paths of all shards. In path order, such a tree is given by the
depths down to which neighbouring paths run together, so three numbers a shard are
broadcast. With its own paths they tell a shard which of its nodes are cut.

Each shard finishes all other nodes in one pass over its sorted paths. For cut nodes it
gives sums, and every part of a sum is counted in one shard only, so that a plain
aggregation completes them.
"""

from __future__ import annotations

from array import array
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.shards import sorted_shards
from turnstile.session import materialize

#: Bytes of a turn's digest in a path.
STEP = 16
#: Conversation ids in one row of text, and rows in one batch given back to Spark.
IDS_A_ROW, ROWS_A_BATCH = 1024, 4096
#: Cut nodes sent to every executor at most (24 bytes each); more are joined by a shuffle.
BROADCAST_NODES = 1_000_000

NODE = """conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long,
    saved_tokens long, ends_sha256 string"""
_FOUND = f"{NODE}, origin long, parent_origin long, at long, ids string"
_NO_IDS = sha256(b"").hexdigest()


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path`` (one digest a turn) and ``sizes`` (bytes of each text)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    step = F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("bytes"))
    paths = (
        turns.where("conv_id is not null")
        .select(F.col("conv_id").cast("long").alias("conv_id"), step.alias("step"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("step")).alias("steps"))
        .select("conv_id", F.unhex(F.array_join("steps.digest", "")).alias("path"), F.col("steps.bytes").alias("sizes"))
    )
    if conversations is None:
        return paths
    ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    none = [F.lit(b"").alias("path"), F.array().cast("array<long>").alias("sizes")]
    return paths.unionByName(ids.join(paths.select("conv_id"), "conv_id", "left_anti").select("conv_id", *none))


def _together(a: bytes, b: bytes) -> int:
    """How many first turns two paths share."""
    n, at = min(len(a), len(b)), 0
    while at < n and a[at : at + STEP] == b[at : at + STEP]:
        at += STEP
    return at // STEP


def _skeleton(shards: DataFrame) -> dict[int, tuple[int, int, int, int]]:
    """Per shard that holds paths: its place among them, and the depths down to which its
    first path runs together with the shard before (-1 if none), with its own last path,
    and its last path with the shard after (-1 if none)."""

    def depths(batches):
        for batch in batches:
            ends = zip(*(batch.column(c).to_pylist() for c in ("first", "last", "next")))
            found = [(_together(a, b), -1 if c is None else _together(b, c)) for a, b, c in ends]
            cells = [batch.column("shard"), *(pa.array(c, pa.int64()) for c in zip(*found))]
            if found:
                yield pa.RecordBatch.from_arrays(cells, ["shard", "through", "after"])

    edges = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    edges = edges.withColumn("next", F.lead("first").over(Window.orderBy("shard")))
    rows = edges.mapInArrow(depths, "shard int, through long, after long").collect()
    found, before = {}, -1
    for place, (shard, through, after) in enumerate(sorted(rows)):
        found[shard] = place, before, through, after
        before = after
    return found


class _Shard:
    """One pass over the sorted paths of a shard. Nodes are numbered as they open, so the
    nodes of the first path have their depth as number."""

    def __init__(self, shard: int, skeleton: dict[int, tuple[int, int, int, int]]):
        self.place, self.before, _, self.after = skeleton[shard]
        self.skeleton = list(skeleton.values())
        self.names = ("conv", "depth", "parent", "convs", "children", "leaves", "saved", "bytes")
        self.node = {name: array("q") for name in self.names}
        self.digests: dict[int, str] = {}
        self.cut_ids: list[tuple[int, int, str]] = []
        self.open: list[int] = []
        self.path, self.ending = None, []

    def _enter(self, depth: int, size: int) -> None:
        parent = self.open[-1] if self.open else -1
        self.open.append(len(self.node["conv"]))
        for name, value in zip(self.names, (1 << 62, depth, parent, 0, 0, 0, 0, size)):
            self.node[name].append(value)

    def _leave(self, cut_after: bool = False) -> None:
        """Close the deepest open node and add it to its parent. A node's first shard
        counts it as a child and takes off the one copy that must be kept; its last shard
        knows whether it has children."""
        n, node = self.node, self.open.pop()
        begins = node > self.before
        # Above the deepest node that reaches back, each has the next one as its child.
        if not n["children"][node] and not cut_after and node >= self.before:
            n["leaves"][node] += 1
        n["saved"][node] += (n["convs"][node] - begins) * n["bytes"][node]
        parent = n["parent"][node]
        if parent >= 0:
            n["conv"][parent] = min(n["conv"][parent], n["conv"][node])
            for name in ("convs", "leaves", "saved"):
                n[name][parent] += n[name][node]
            n["children"][parent] += begins

    def _end(self, cut_after: bool = False) -> None:
        """Digest the ids of the conversations that end at the current path."""
        if self.ending:
            node, ids = self.open[-1], self.ending
            if node <= self.before or cut_after:
                for at in range(0, len(ids), IDS_A_ROW):
                    self.cut_ids.append((node, at, ",".join(map(str, ids[at : at + IDS_A_ROW]))))
            else:
                self.digests[node] = sha256(",".join(map(str, ids)).encode()).hexdigest()
            self.ending = []

    def add(self, conv_id: int, path: bytes, sizes: list[int]) -> None:
        if path != self.path:
            shared = -1 if self.path is None else _together(self.path, path)
            self._end()
            while len(self.open) > shared + 1:
                self._leave()
            for depth in range(shared + 1, len(path) // STEP + 1):
                self._enter(depth, sizes[depth - 1] if depth else 0)
            self.path = path
        node = self.open[-1]
        self.node["conv"][node] = min(self.node["conv"][node], conv_id)
        self.node["convs"][node] += 1
        self.ending.append(conv_id)

    def finish(self):
        """All nodes of the shard as record batches."""
        last = len(self.open) - 1
        cut = [*range(self.before + 1), *self.open[: self.after + 1]]
        self._end(last <= self.after)
        while self.open:
            self._leave(len(self.open) - 1 <= self.after)
        n = {name: np.frombuffer(values, np.int64) for name, values in self.node.items()}
        origin = np.full(len(n["conv"]), -1)
        for node in cut:
            origin[node] = self._origin(int(n["depth"][node])) if node <= self.before else self.place
        parent = n["parent"]
        up = np.where(parent >= 0, origin[parent], -1)
        named = (parent >= 0) & (up < 0)
        columns = [
            (n["conv"], None), (n["depth"], None), (n["conv"][parent], ~named), (n["convs"], None), (n["children"], None),
            (n["leaves"], None), (n["saved"], None), (None, None), (origin, origin < 0), (up, up < 0),
        ]
        schema = pa.schema([(f.split()[0], pa.string() if f.endswith("string") else pa.int64()) for f in _FOUND.split(",")])
        for lo in range(0, len(parent), ROWS_A_BATCH):
            hi = min(lo + ROWS_A_BATCH, len(parent))
            digests = pa.array([self.digests.get(i, None if origin[i] >= 0 else _NO_IDS) for i in range(lo, hi)], pa.string())
            cells = [digests if v is None else pa.array(v[lo:hi], mask=None if m is None else m[lo:hi]) for v, m in columns]
            yield pa.RecordBatch.from_arrays([*cells, pa.nulls(hi - lo, pa.int64()), pa.nulls(hi - lo, pa.string())], schema=schema)
        for lo in range(0, len(self.cut_ids), ROWS_A_BATCH):
            rows = self.cut_ids[lo : lo + ROWS_A_BATCH]
            yield pa.RecordBatch.from_pylist(
                [
                    {"depth": int(n["depth"][node]), "origin": int(origin[node]), "at": (self.place << 40) + at, "ids": ids}
                    for node, at, ids in rows
                ],
                schema=schema,
            )

    def _origin(self, depth: int) -> int:
        """The shard in which a node that reaches back over the boundary begins."""
        for place, before, through, _ in reversed(self.skeleton[: self.place]):
            if min(before, through) < depth:
                return place
        raise ValueError("a node has no first shard")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of conversations, from the root without turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    A node is named by ``conv_id``, the smallest of its conversations, and ``depth``, its
    number of turns, so its text is the first ``depth`` turns of that conversation.
    Further columns: ``parent_conv_id``, ``n_convs`` that begin with it, ``n_children``,
    ``n_leaves`` (nodes without children at or below it), ``saved_tokens`` (bytes of text
    that storing each node once saves at and below it) and ``ends_sha256``, the digest of
    the comma-joined ids of the conversations that end there.

    Turns are ordered by ``turn``, nulls first; equal ones by a digest of role and text. A
    null role or text is an empty one, repeated rows are turns of their own, and rows
    without a ``conv_id`` belong to no conversation. ``conversations`` may list further
    ids (``conv_id``) that have no turns: they end at the root. An empty table has no nodes.
    """
    shards = sorted_shards(conversation_paths(turns, conversations), "path", "conv_id")
    skeleton = _skeleton(shards)
    told = shards.sparkSession.sparkContext.broadcast(skeleton)

    def walk(batches):
        shard = None
        for batch in batches:
            if shard is None and batch.num_rows:
                shard = _Shard(batch.column("shard")[0].as_py(), told.value)
            for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "path", "sizes"))):
                shard.add(*row)
        if shard:
            yield from shard.finish()

    found = materialize(shards.mapInArrow(walk, _FOUND))
    cut = found.where("origin is not null")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = cut.where("ids is null").groupBy("origin", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("parent_origin").alias("parent_origin"), F.max("ends_sha256").alias("whole"), *sums
    )
    merged = merged.join(_digests(cut.where("ids is not null")), ["origin", "depth"], "left")
    digest = F.coalesce("whole", "ends_sha256", F.lit(_NO_IDS))
    merged = materialize(merged.withColumn("ends_sha256", digest).drop("whole"))

    names = merged.select(
        F.col("origin").alias("parent_origin"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("cut_parent")
    )
    if sum(before + 1 for _, before, *_ in skeleton.values()) <= BROADCAST_NODES:
        names = F.broadcast(names)
    rows = found.where("origin is null").drop("origin", "at", "ids").unionByName(
        merged.drop("origin").withColumn("parent_conv_id", F.lit(None).cast("long"))
    )
    rows = rows.join(names, ["parent_origin", "depth"], "left")
    rows = rows.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "cut_parent"))
    return rows.select(*[field.split()[0] for field in NODE.split(",")])


def _digests(pieces: DataFrame) -> DataFrame:
    """``ends_sha256`` of every cut node, from its texts of ids in order. Only one text is
    held at a time, however many conversations end at a node."""

    def digest(batches):
        at, running, done = None, None, []
        for batch in batches:
            for *node, ids in zip(*(batch.column(c).to_pylist() for c in ("origin", "depth", "ids"))):
                if node != at:
                    if at:
                        done.append((*at, running.hexdigest()))
                    at, running = node, sha256(ids.encode())
                else:
                    running.update(b"," + ids.encode())
        if at:
            done.append((*at, running.hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["origin", "depth", "ends_sha256"])

    ordered = pieces.repartition("origin", "depth").sortWithinPartitions("origin", "depth", "at")
    return ordered.select("origin", "depth", "ids").mapInArrow(digest, "origin long, depth long, ends_sha256 string")
