"""Conversation beginnings and the draw towards a target, against brute force."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from turnstile.llm.prefix_trie import prefix_trie
from turnstile.llm.resampling import features, resample


def _trie(convs):
    """Every node's row, from the turns of each conversation."""
    members, kids = defaultdict(list), defaultdict(set)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                kids[tuple(turns[: d - 1])].add(tuple(turns[:d]))

    def below(node):
        yield node
        for kid in kids[node]:
            yield from below(kid)

    rows = []
    for node, held in members.items():
        under = list(below(node))
        ends = sorted(c for c in held if len(convs[c]) == len(node))
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in under if x)
        parent = min(members[node[:-1]]) if node else None
        leaves = sum(not kids[x] for x in under)
        digest = sha256(",".join(map(str, ends)).encode()).hexdigest()
        rows.append((min(held), len(node), parent, len(held), len(kids[node]), leaves, saved, digest))
    return sorted(rows, key=str)


@pytest.mark.parametrize("seed", range(4))
def test_prefix_trie_equals_brute_force(spark, seed):
    """Made-up conversations with shared beginnings, copies, ids that end inside others,
    nulls and ids without turns, over more shards than there are different paths."""
    draw = random.Random(seed)
    turns = [("user", "a"), ("assistant", "é"), ("", "b"), ("user", "ab"), ("usera", "b")]
    convs = {c: [] for c in range(-3, 5)}
    for c in range(5, 160):
        convs[c] = draw.choices(turns, [9, 3, 1, 1, 1], k=draw.choice([1, 2, 3, 3, 6]))
        if c > 100:
            convs[c] = convs[7]
    rows = [(c, i or None, r or None, t, "x") for c, held in convs.items() for i, (r, t) in enumerate(held)]
    rows += [(None, 1, "user", "no id", "x")]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, path string").repartition(4)
    ids = spark.createDataFrame([(c,) for c in convs] * 2, "conv_id long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = [tuple(r) for r in prefix_trie(table, ids).collect()]
        alone = prefix_trie(table).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(got, key=str) == _trie(convs)
    assert sorted(map(tuple, alone), key=str) == _trie({c: t for c, t in convs.items() if t})


def test_an_empty_table_has_no_beginnings(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie(empty).collect() == []


def _drawn(docs, target, buckets, longest, share, least, seed):
    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    def bucket(run):
        return zlib.crc32(run.encode()) % buckets

    s, t = (Counter(bucket(r) for text in texts for r in runs(text)[1]) for texts in ([d[1] for d in docs], target))
    s_all, t_all = sum(s.values()) + buckets, sum(t.values()) + buckets
    rows = []
    for doc_id, text in docs:
        words, found = runs(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all))) for b in map(bucket, found))
        h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append([doc_id, len(words), len(found), weight, score, None])
    may = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[4], r[0] is not None, r[0] or 0))
    for rank, row in enumerate(may[: share[0] * len(may) // share[1]], 1):
        row[5] = rank
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("longest,share", [(1, (10, 100)), (2, (1, 2)), (3, (1, 1))])
def test_resampling_equals_brute_force(spark, longest, share):
    """Nulls, texts without words, repeated rows, tied scores and a clashing column."""
    draw = random.Random(longest)
    words = ["One", "two", "été", "ÉTÉ", "4", "x-y", "_", "a`b", "longer"]
    docs = [(i, " ".join(draw.choices(words, k=draw.randrange(60)))) for i in range(400)]
    docs += [(None, "two two two four five six"), (None, None), (7, ""), (900, "- _ -")] + docs[:30] + [(55, docs[3][1])] * 40
    target = ["two longer words", None, "été 4 4", ""]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, rank int").repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = resample(table, wanted, share, 5, 2024, 50, longest)
    assert sorted(map(tuple, got.collect()), key=str) == _drawn(docs, target, 50, longest, share, 5, 2024)


def test_resampling_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample(none, none).collect() == []


def test_features_do_not_depend_on_windows(monkeypatch):
    text = b"One two-three " * 9 + "é".encode() * 30
    whole = sorted(f for part in features(text, 3) for f in part)
    monkeypatch.setattr("turnstile.llm.resampling.WINDOW", 7)
    assert sorted(f for part in features(text, 3) for f in part) == whole
