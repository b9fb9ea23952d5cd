"""Stages of the corpus pipeline."""

from __future__ import annotations

from collections import Counter

from corpus_pipeline import SEQUENCE, drop_near_duplicates, pack_sequences


def test_ids_never_decide_whether_a_text_is_a_copy(spark):
    words = [f"w{i}" for i in range(60)]
    copied, near = " ".join(words), " ".join([*words, "end"])
    rows = [
        (7, copied),
        (3, near),
        (None, copied),
        (5, "one text under a repeated id"),
        (5, "quite another text under the same number"),
        (None, "a text without any id"),
        (None, "and a second one that has none either"),
        (9, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[1], *rows[3:]], key=str)


def test_short_documents_do_not_fill_whole_sequences(spark):
    docs = spark.createDataFrame([(i, f"word {i}") for i in range(100)], "doc_id long, text string")
    held = Counter(r["sequence_id"] for r in pack_sequences(spark, docs, "").collect())
    assert sum(held.values()) == 100 and max(held.values()) == SEQUENCE.documents
