"""Language labels for mixed-language text.

Every word gets a score per language from its letter sequences. The scripts of its
letters narrow the candidates, and a Viterbi pass over the words, with a penalty for each
change of language, labels spans. The document's language is the one with most letters.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.batches import extended, map_texts, slices
from turnstile.llm.words import mix

#: Counted letter sequences are hashed into this many.
SEQUENCES = 1 << 16
#: Log-likelihood lost by each change of language within a text.
SWITCH_PENALTY = 12.0
#: A language is a candidate for a script that holds at least this share of its letters.
SCRIPT_SHARE = 0.01
UNDETERMINED = "und"
#: Characters scored at a time.
WINDOW = 500_000

# First code point of each script's ranges, in order; letters between two starts belong to
# the earlier one. Ranges that share a name are one script.
SCRIPTS = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"),
    (0x0590, "hebrew"), (0x0600, "arabic"), (0x0700, "other"), (0x0900, "devanagari"),
    (0x0980, "bengali"), (0x0A00, "gurmukhi"), (0x0A80, "gujarati"), (0x0B00, "oriya"),
    (0x0B80, "tamil"), (0x0C00, "telugu"), (0x0C80, "kannada"), (0x0D00, "malayalam"),
    (0x0D80, "sinhala"), (0x0E00, "thai"), (0x0E80, "lao"), (0x0F00, "tibetan"),
    (0x1000, "myanmar"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"),
    (0x1400, "other"), (0x1780, "khmer"), (0x1800, "other"), (0x1E00, "latin"),
    (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"),
    (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"),
    (0xF900, "han"), (0xFB00, "latin"), (0xFB1D, "hebrew"), (0xFB50, "arabic"),
    (0xFF00, "latin"), (0xFF66, "kana"), (0x10000, "other"), (0x20000, "han"),
)
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})


@cache
def _letters() -> np.ndarray:
    """For every code point: 0 if it is no letter, else one plus its script's number."""
    table = np.zeros(0x110000, np.uint8)
    for (start, name), (end, _) in zip(SCRIPTS, (*SCRIPTS[1:], (0x110000, ""))):
        table[start:end] = SCRIPT_NAMES.index(name) + 1
    marks = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    return table * marks


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # letter sequences x languages: log-probabilities
    candidates: np.ndarray  # scripts x languages


@dataclass
class _Words:
    """The words of some texts: their text, letters, script and letter sequences."""

    owner: np.ndarray
    letters: np.ndarray
    script: np.ndarray
    sequences: np.ndarray
    first_sequence: np.ndarray


def _read_words(texts: list[str]) -> _Words:
    lowered = [t.lower() for t in texts]
    points = np.frombuffer(("\n".join(lowered) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    script = _letters()[points]
    is_letter = script > 0
    here = np.where(is_letter, points, 0).astype(np.uint64)
    one = np.r_[np.uint64(0), here[:-1]]
    two = np.where(one > 0, np.r_[np.uint64(0), one[:-1]], 0).astype(np.uint64)
    # Every letter with the two before it, and the end of the word with its last two.
    at = np.flatnonzero(is_letter | (one > 0))
    sequences = mix(two[at] << np.uint64(42) | one[at] << np.uint64(21) | here[at]) % np.uint64(SEQUENCES)
    first = np.flatnonzero(is_letter & (one == 0))
    last = np.flatnonzero(~is_letter & (one > 0))
    ends = np.cumsum([len(t) + 1 for t in lowered])
    return _Words(
        np.searchsorted(ends, first, side="right"),
        last - first,
        script[first] - 1,
        sequences.astype(np.int64),
        np.searchsorted(at, first),
    )


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Learn letter sequences from all rows of ``labelled`` (``text``, ``lang``).

    Rows with a null language or text teach nothing. Counts are summed by Spark; the
    model has a fixed number of them per language, whatever the size of the table.
    """

    def count(batches):
        counts: dict[str, np.ndarray] = {}
        for part, texts in slices(batches, "text", WINDOW):
            langs = part.column("lang").to_pylist()
            for lang in dict.fromkeys(langs):
                words = _read_words([t for t, x in zip(texts, langs) if x == lang])
                total = counts.setdefault(lang, np.zeros(SEQUENCES + len(SCRIPT_NAMES), np.int64))
                total[:SEQUENCES] += np.bincount(words.sequences, minlength=SEQUENCES)
                total[SEQUENCES:] += np.bincount(
                    words.script, words.letters, minlength=len(SCRIPT_NAMES)
                ).astype(np.int64)
        for lang, total in counts.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(total[at])], ["lang", "slot", "n"]
            )

    rows = (
        labelled.where("text is not null and lang is not null")
        .select("text", F.col("lang").cast("string").alias("lang"))
        .transform(map_texts, count, "lang string, slot long, n long")
        .groupBy("lang", "slot")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(rows["lang"].unique())
    table = np.zeros((SEQUENCES + len(SCRIPT_NAMES), len(languages)))
    table[rows["slot"].to_numpy(np.int64), rows["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(np.int64)] = rows["n"]
    counts, scripts = table[:SEQUENCES] + 0.5, table[SEQUENCES:]
    scores = np.log(counts / counts.sum(0)) if languages else counts
    return LanguageModel(languages, scores.astype(np.float32), scripts >= SCRIPT_SHARE * np.maximum(1, scripts.sum(0)))


def _label_spans(scores: np.ndarray, owner: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of every word, given its text's other words (Viterbi). All texts
    advance together, one word at a time; the longest texts come first, so those still
    running are a prefix."""
    starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    lengths = np.diff(np.r_[starts, len(owner)])
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    running = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    best = scores[starts].copy()
    came = np.zeros(scores.shape, np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)[None, :]
    for t in range(1, lengths[0]):
        n = running[t]
        before, at = best[:n], starts[:n] + t
        top = before.argmax(1)
        switched = before[np.arange(n), top][:, None] - penalty
        came[at] = np.where(before >= switched, own, top[:, None])
        best[:n] = np.maximum(before, switched) + scores[at]
    labels = np.zeros(len(owner), np.int16)
    state = best.argmax(1)
    for t in range(lengths[0] - 1, -1, -1):
        n = running[t]
        at = starts[:n] + t
        labels[at] = state[:n]
        state[:n] = came[at, state[:n]]
    return labels


def _word_languages(texts: list[str], model: LanguageModel) -> tuple[_Words, np.ndarray]:
    words = _read_words(texts)
    if not len(words.owner) or not model.languages:
        return words, np.zeros(0, np.int16)
    scores = np.add.reduceat(model.scores[words.sequences], words.first_sequence, axis=0)
    allowed = model.candidates[words.script]
    allowed |= ~allowed.any(1, keepdims=True)
    return words, _label_spans(np.where(allowed, scores, scores - 1000), words.owner, SWITCH_PENALTY)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Every row of ``docs`` with ``lang_pred``, ``score`` (the share of its letters in
    spans of that language) and ``spans``, the languages in reading order with the number
    of words each covers.

    A null text, or one without letters, is ``und`` with score 0 and no spans; so is every
    text when the model knows no language. Equal letter counts go to the first language in
    alphabetical order. Other columns pass through, except old columns of those names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score", "spans")
    span = pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int64())]))

    def label(batches):
        model = shared.value
        for part, texts in slices(batches, "text", WINDOW):
            words, labels = _word_languages(texts, model)
            n, k = len(texts), max(1, len(model.languages))
            share = np.zeros((n, k))
            spans: list[list] = [[] for _ in range(n)]
            if len(labels):
                share = np.bincount(words.owner * k + labels, words.letters, minlength=n * k).reshape(n, k)
                edge = np.flatnonzero(np.r_[True, (words.owner[1:] != words.owner[:-1]) | (labels[1:] != labels[:-1])])
                for at, count in zip(edge, np.diff(np.r_[edge, len(labels)])):
                    spans[words.owner[at]].append({"lang": model.languages[labels[at]], "words": int(count)})
            total, top = share.sum(1), share.argmax(1)
            names = [model.languages[i] if x else UNDETERMINED for i, x in zip(top, total)]
            score = share.max(1) / np.maximum(1, total)
            yield pa.RecordBatch.from_arrays(
                part.columns + [pa.array(names, pa.string()), pa.array(score), pa.array(spans, span)],
                part.schema.names + ["lang_pred", "score", "spans"],
            )

    return map_texts(
        docs, label, extended(docs, "lang_pred string, score double, spans array<struct<lang:string,words:bigint>>")
    )
