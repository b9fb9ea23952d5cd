"""Long texts reach Python workers in small parts."""

from __future__ import annotations

import pyarrow as pa
import pytest

from turnstile.llm.batches import map_texts, slices

LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def no_limit(spark):
    """The session without a limit of its own, which it gets back afterwards."""
    own = spark.conf.get(LIMIT, None)
    spark.conf.unset(LIMIT)
    yield
    spark.conf.unset(LIMIT)
    if own is not None:
        spark.conf.set(LIMIT, own)


def test_long_texts_come_in_small_batches(spark, no_limit):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "bytes": [batch.nbytes]})

    docs = spark.range(0, 4000, 1, 1).selectExpr("repeat('word ', 1000) as text")
    found = map_texts(docs, sizes, "rows long, bytes long").collect()
    assert sum(r["rows"] for r in found) == 4000
    assert max(r["bytes"] for r in found) < 5 * 1024 * 1024


def test_slices_hold_every_row_once():
    texts = ["aa", None, "é" * 7, "", "b", "ccc", None]
    batch = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string()), "id": list(range(7))})
    found = [(part.column("id").to_pylist(), held) for part, held in slices([batch, batch.slice(0, 0)], "text", 4)]
    assert found == [([0, 1], ["aa", ""]), ([2], ["é" * 7]), ([3, 4, 5, 6], ["", "b", "ccc", ""])]


def test_memory_is_given_back_between_slices(monkeypatch):
    class Pool:
        releases = 0

        def release_unused(self):
            self.releases += 1

    pool = Pool()
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    batch = pa.RecordBatch.from_pydict({"text": ["aaaa", "bbbb", "cccc"]})
    assert [pool.releases for _ in slices([batch], "text", 4)] == [0, 1, 2]
    assert pool.releases == 3
