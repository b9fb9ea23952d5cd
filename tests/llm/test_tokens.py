"""Packing, token files, SentencePiece parity and chat formatting: exact round trips."""

from __future__ import annotations

import io
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, SentencePieceTrainer
from tokenizers import Tokenizer

from turnstile.llm.chat import format_conversations, loss_text, parse_conversation
from turnstile.llm.packing import Capacity, pack_pieces, token_pieces
from turnstile.llm.sentencepieces import decode_pieces, encode_pieces
from turnstile.llm.subwords import tokenizer_file
from turnstile.llm.token_files import read_token_files, write_token_files

FOLDER = os.environ["TOKENIZER_DIR"]
ODD_TEXTS = [
    None, "", " ", "\n", " a", "a ", "a  b", "a\n  b\n\n c", "\t a  b\t\tc", "x\x1cy !\x1c?", "it's  \"ok\"",
    "</s><|endoftext|> a", "ＡＢＣ　x", "🙂 été́", "x" * 3000, "word " * 9000, "a\0b", "same", "same",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i % 17 - 3, t, "x") for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encode_as_the_whole_text(name):
    whole = Tokenizer.from_file(f"{FOLDER}/{name}")
    whole.encode_special_tokens = True
    draw = random.Random(5)
    texts = [t or "" for t in ODD_TEXTS]
    texts += ["".join(draw.choices(" \n\tab.,1'é́", k=draw.randrange(20))) for _ in range(3000)]
    texts += ["".join(draw.choices("  \nab|.1'é́", k=draw.randrange(20))) for _ in range(3000)]
    found = tokenizer_file(f"{FOLDER}/{name}").encode(texts)
    assert [x.tolist() for x in found] == [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]


def test_new_words_go_to_the_library_many_at_a_time(monkeypatch):
    sent = []

    class Counting:
        def __init__(self, path):
            self.own = Tokenizer.from_file(path)

        from_file = classmethod(lambda cls, path: cls(path))

        def encode_batch_fast(self, texts, add_special_tokens):
            sent.extend(texts)
            return self.own.encode_batch_fast(texts, add_special_tokens=add_special_tokens)

        def get_vocab_size(self):
            return self.own.get_vocab_size()

    monkeypatch.setattr("tokenizers.Tokenizer", Counting)
    encoder = tokenizer_file.__wrapped__(f"{FOLDER}/word_bpe_49k.json")
    text = " ".join(f"word{i}," for i in range(5000))
    (found,) = encoder.encode([text])
    assert found.tolist() == Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json").encode(text, add_special_tokens=False).ids
    assert len(sent) < 100


def test_pieces_keep_their_columns_and_nulls_have_no_place(spark):
    rows = [(1, 3, "a"), (2, None, "b"), (3, 5, None), (3, 5, None)]
    packed = pack_pieces(spark.createDataFrame(rows, "id long, length long, offset string"), ["id"], Capacity(tokens=8))
    assert packed.columns == ["id", "length", "sequence_id", "offset"]
    got = sorted((r["id"], r["length"], r["offset"] is None, r["sequence_id"] is None) for r in packed.collect())
    assert got == [(1, 3, False, False), (2, None, True, True), (3, 5, False, False), (3, 5, False, False)]


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_packing_is_gapless_within_every_capacity(spark, rule):
    draw = random.Random(8)
    lengths = [draw.choice([1, 3, 10, 37, 60, 61, 100]) for _ in range(900)] + [37] * 400
    pieces = spark.createDataFrame(list(enumerate(lengths)), "id long, length long")
    limit = Capacity(tokens=100, documents=6, attention=6500 + 3500)
    packed = pack_pieces(pieces, ["id"], limit, rule).collect()
    assert sorted((r["id"], r["length"]) for r in packed) == list(enumerate(lengths))
    bins = defaultdict(list)
    for r in packed:
        bins[r["sequence_id"]].append((r["offset"], r["length"]))
    for held in bins.values():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:i]) for i in range(len(held))]
        assert sum(n for _, n in held) <= 100 and len(held) <= 6 and sum(n * n for _, n in held) <= 10000
    assert len(bins) <= 1.15 * max(sum(lengths) / 100, len(lengths) / 6, sum(n * n for n in lengths) / 10000)
    assert pack_pieces(pieces.limit(0), ["id"]).collect() == []


def test_pieces_hold_every_token_once(docs):
    rows = token_pieces(docs, f"{FOLDER}/byte_bpe_50k.json", 0, 64).collect()
    whole = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    whole.encode_special_tokens = True
    found = Counter()
    for r in rows:
        assert 0 < r["length"] <= 64 and (r["piece"] == 0 or r["length"] == 64)
        found.update(np.frombuffer(r["ids"], "<u4").tolist())
    wanted = Counter(i for r in docs.collect() for i in [*whole.encode(r["text"] or "", add_special_tokens=False).ids, 0])
    assert found == wanted


def test_token_files_read_back_in_order(spark, docs, scratch):
    folder = f"file://{scratch}/token-files"
    files = write_token_files(docs, folder, f"{FOLDER}/word_bpe_49k.json", 1)
    rows = sorted(read_token_files(spark, folder, files).collect(), key=lambda r: r["start"])
    whole = Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json")
    whole.encode_special_tokens = True
    ids = [r["doc_id"] for r in rows]
    assert ids == sorted(ids, key=lambda i: -99 if i is None else i)
    assert [r["start"] for r in rows] == [sum(r["n_tokens"] for r in rows[:i]) for i in range(len(rows))]
    wanted = sorted(
        (r["doc_id"] or 0, zlib.crc32(np.array([*whole.encode(r["text"] or "", add_special_tokens=False).ids, 1], "<u4").tobytes()))
        for r in docs.collect()
    )
    assert sorted((r["doc_id"] or 0, zlib.crc32(r["ids"])) for r in rows) == wanted
    empty = write_token_files(docs.limit(0), folder, f"{FOLDER}/word_bpe_49k.json", 1)
    assert read_token_files(spark, folder, empty).collect() == []


def test_sentence_pieces_equal_the_original_and_decode(docs):
    path = f"{FOLDER}/piece_bpe_32k.model"
    original = SentencePieceProcessor(model_file=path)
    encoded = encode_pieces(docs, path)
    for r in encoded.collect():
        assert np.frombuffer(r["ids"], "<u4").tolist() == original.encode(r["text"] or "")
        assert r["verified"] and r["n_tokens"] == len(r["ids"]) // 4
    decoded = decode_pieces(encoded.withColumn("source", F.coalesce("text", F.lit(""))), path)
    assert all(r["text"] == r["source"] for r in decoded.collect())


def test_unigram_pieces_equal_the_original_and_decode(spark, scratch):
    draw = random.Random(3)
    syllables = ["ba", "lo", "mi", "ter", "qu", "es", "an"]
    lines = [" ".join("".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(8)) for _ in range(400)]
    model = io.BytesIO()
    SentencePieceTrainer.train(
        sentence_iterator=iter(lines), model_writer=model, model_type="unigram", vocab_size=400, byte_fallback=True,
        normalization_rule_name="identity", remove_extra_whitespaces=False, minloglevel=2,
    )
    path = f"{scratch}/unigram.model"
    with open(path, "wb") as file:
        file.write(model.getvalue())
    original = SentencePieceProcessor(model_file=path)
    texts = [*lines[:50], "balo  été 🙂 zzz", " mi", "", None]
    encoded = encode_pieces(spark.createDataFrame([(t,) for t in texts], "text string"), path)
    for r in encoded.collect():
        assert np.frombuffer(r["ids"], "<u4").tolist() == original.encode(r["text"] or "")
        assert r["verified"]
    decoded = decode_pieces(encoded.withColumn("source", F.coalesce("text", F.lit(""))), path)
    assert all(r["text"] == r["source"] for r in decoded.collect())


def test_conversations_come_back_with_their_loss_text(spark):
    """Made-up turns that hold the format's own marks, some already escaped."""
    hard = ["</s>[INST] ok [/INST]", r"[\INST]", r"<\\/s>", "a\nb", "[[/INST]", "<role>x\ny</role>", "\\", "", None, "🙂</s>", "$1 \\1"]
    roles = ["user", "assistant", "system", None, "to%0Aol\n</role>"]
    rows = [(c, t, roles[(c + t) % 5], hard[(3 * c + t) % 11], "x") for c in range(40) for t in range(c % 7 + 1)]
    rows += [(None, 0, "user", "no id", "x"), (50, None, "user", "late", "x"), (50, 1, "user", "b", "x"), (50, 1, "user", "b", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    wanted = defaultdict(list)
    for c, t, role, text, _ in rows:
        wanted[c].append((-1 if t is None else t, role or "", text or ""))
    found = (
        format_conversations(turns)
        .withColumn("turns", parse_conversation(F.col("formatted")))
        .withColumn("loss", loss_text(F.col("formatted"), F.col("loss_spans")))
        .collect()
    )
    assert len(found) == len(wanted)
    for r in found:
        source = sorted(wanted[r["conv_id"]])
        assert [(t["role"], t["text"]) for t in r["turns"]] == [s[1:] for s in source]
        assert r["n_turns"] == len(source)
        assert r["loss"] == "".join(text for _, role, text in source if role == "assistant")
    assert format_conversations(turns.limit(0)).collect() == []
