"""SentencePiece models on the tokenizers library.

The model file is parsed, and its pieces, scores, normaliser flags and byte fallback are
rebuilt as a tokenizer of that library. Each distinct word that a worker meets is encoded
by both libraries and compared, and decoded again, so every document carries proof that
its ids are those of the model.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from turnstile.llm.batches import extended, slices
from turnstile.llm.subwords import SubwordEncoder

SPACE = "▁"
# Numbers of the model file's fields and values: piece types, and the two model types.
UNKNOWN, BYTE = 2, 6
UNIGRAM, PAIRS = 1, 2


@dataclass
class PieceModel:
    pieces: list[tuple[str, float, int]]  # text, score, type
    kind: int
    byte_fallback: bool
    add_prefix: bool
    trim_spaces: bool
    normaliser: str
    character_map: bytes


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The fields of one protobuf message: number and value."""

    def number(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            byte = data[at]
            value |= (byte & 127) << shift
            at, shift = at + 1, shift + 7
            if byte < 128:
                return value, at

    at = 0
    while at < len(data):
        key, at = number(at)
        kind = key & 7
        if kind == 0:
            value, at = number(at)
        else:
            size, at = number(at) if kind == 2 else ({1: 8, 5: 4}[kind], at)
            value, at = data[at : at + size], at + size
        yield key >> 3, value


def parse_model(data: bytes) -> PieceModel:
    """Read a SentencePiece model file."""
    pieces, trainer, normaliser = [], {}, {}
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, 1)))
        elif number == 2:
            trainer = dict(_fields(value))
        elif number == 3:
            normaliser = dict(_fields(value))
    return PieceModel(
        pieces,
        trainer.get(3, UNIGRAM),
        bool(trainer.get(35, 0)),
        bool(normaliser.get(3, 1)),
        bool(normaliser.get(4, 1)),
        normaliser.get(1, b"").decode(),
        normaliser.get(2, b""),
    )


def build_tokenizer(model: PieceModel):
    """The same model as a tokenizer of the tokenizers library. It takes texts with their
    leading space mark already in place (see ``piece_encoder``)."""
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers

    ids = {text: i for i, (text, _, _) in enumerate(model.pieces)}
    unknown = next((i for i, p in enumerate(model.pieces) if p[2] == UNKNOWN), 0)
    if model.kind == UNIGRAM:
        core = models.Unigram([p[:2] for p in model.pieces], unknown, model.byte_fallback)
    elif model.kind == PAIRS:
        merges = []
        for text, score, kind in model.pieces:
            if kind == 1:
                halves = [(text[:i], text[i:]) for i in range(1, len(text))]
                halves = sorted((ids[a], ids[b], a, b) for a, b in halves if a in ids and b in ids)
                merges += [(-score, n, a, b) for n, (_, _, a, b) in enumerate(halves)]
        merges.sort(key=lambda m: m[0])
        core = models.BPE(
            ids, [m[2:] for m in merges], unk_token=model.pieces[unknown][0], fuse_unk=True, byte_fallback=model.byte_fallback
        )
    else:
        raise ValueError(f"model type {model.kind} has no counterpart in the tokenizers library")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.character_map)] if model.character_map else []
    if model.trim_spaces:
        steps.append(normalizers.Replace(Regex(" {2,}"), " "))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    tokenizer.decoder = decoders.Sequence([decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse()])
    return tokenizer


class PieceEncoder:
    """Encodes and decodes with the rebuilt tokenizer and checks each new word."""

    def __init__(self, path: str, threads: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "true" if threads > 1 else "false"
        os.environ["RAYON_NUM_THREADS"] = str(threads)
        from sentencepiece import SentencePieceProcessor

        with open(path, "rb") as file:
            data = file.read()
        self.model = parse_model(data)
        self.tokenizer = build_tokenizer(self.model)
        self.original = SentencePieceProcessor(model_proto=data)
        self.differ: set[str] = set()
        self.words = SubwordEncoder(self._encode_words, len(self.model.pieces))

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        ids = []
        for at in range(0, len(words), 20_000):
            part = words[at : at + 20_000]
            own = [e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            back = self.tokenizer.decode_batch(own, skip_special_tokens=False)
            # The original adds a space mark of its own: it replaces the word's first space,
            # or is dropped again from a word that has none.
            bare = [w[1:] if w[0] == " " else w for w in part]
            for word, mine, text, theirs in zip(part, own, back, self.original.encode(bare, num_threads=1)):
                if word == " ":
                    theirs = [self.original.piece_to_id(SPACE)]
                elif word[0] != " ":
                    theirs = theirs[1:]
                if mine != theirs or text != word.replace(SPACE, " "):
                    self.differ.add(word)
            ids += own
        return ids

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[bool]]:
        """Ids of every text, and whether all of its words passed the check."""
        if self.model.trim_spaces:
            texts = [" ".join(filter(None, t.split(" "))) for t in texts]
        marked = [" " + t if t and self.model.add_prefix else t for t in texts]
        ids = self.words.encode(marked)
        return ids, [not self.differ or not any(w in t for w in self.differ) for t in marked]

    def decode(self, ids: list[list[int]]) -> list[str]:
        texts = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
        return [t[1:] if self.model.add_prefix and t[:1] == " " else t for t in texts]


@cache
def piece_encoder(path: str, threads: int = 1) -> PieceEncoder:
    """The encoder of a model file; one per worker process."""
    return PieceEncoder(path, threads)


def encode_pieces(docs: DataFrame, model_file: str, threads: int = 2) -> DataFrame:
    """Every row of ``docs`` with ``ids`` (little-endian unsigned 32-bit), ``n_tokens`` and
    ``verified``: whether the original library gives the same ids for all words of the text
    and they decode to the same words (the space mark itself decodes to a space).

    A null or empty text has no ids. Other columns pass through, except old columns of
    those names.
    """
    docs = docs.drop("ids", "n_tokens", "verified")

    def encode(batches):
        encoder = piece_encoder(model_file, threads)
        for part, texts in slices(batches, "text", 2_000_000):
            ids, verified = encoder.encode(texts)
            new = [
                pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()),
                pa.array([len(i) for i in ids], pa.int64()),
                pa.array(verified, pa.bool_()),
            ]
            yield pa.RecordBatch.from_arrays(part.columns + new, part.schema.names + ["ids", "n_tokens", "verified"])

    return docs.mapInArrow(encode, extended(docs, "ids binary, n_tokens long, verified boolean"))


def decode_pieces(rows: DataFrame, model_file: str) -> DataFrame:
    """Every row of ``rows`` with ``text`` decoded from ``ids``; null ids give a null text."""
    rows = rows.drop("text")

    def decode(batches):
        encoder = piece_encoder(model_file)
        for batch in batches:
            ids = batch.column("ids").to_pylist()
            texts = encoder.decode([np.frombuffer(i or b"", "<u4").tolist() for i in ids])
            texts = [None if i is None else t for i, t in zip(ids, texts)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return rows.mapInArrow(decode, extended(rows, "text string"))
