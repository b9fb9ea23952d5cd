"""Subword ids of whole texts, encoding each distinct piece of text once per worker.

Subword models split a text before white space, so a text's ids are those of its words
one after another. Words repeat: a worker keeps the ids of those it has met and sends only
new ones to the tokenizers library. The ids equal those of encoding the text at once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words a worker remembers. Later ones are encoded again whenever they appear.
REMEMBERED_WORDS = 800_000
_WORDS = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
#: White space other than the space and the line feed, by Python's or Unicode's rules.
#: Texts with any of it are encoded at once, because libraries differ in what they count.
_OTHER_SPACE = [c for c in map(chr, range(0x10000)) if c.isspace() and c not in " \n"] + list("\u180e\u200b\u2060\ufeff")
#: Words sent to the tokenizers library as one text, which takes about half the time of sending
#: each alone. The separator after each is one id that no other word has, so it shows where a
#: word's ids end. Words that hold its character or other white space are sent alone.
JOINED_WORDS, SEPARATOR = 100, " |"
_JOINABLE = re.compile(r"[ \n][^\s|\0\u180e\u200b\u2060\ufeff]+").fullmatch


def _is_plain(text: str) -> bool:
    """Whether one space or line feed stands between all words, and nothing around them."""
    if not text or text[0] in " \n" or text[-1] in " \n" or any(c in text for c in ("  ", " \n", "\n ", "\n\n")):
        return False
    return not ("\0" in text or any(c in text for c in _OTHER_SPACE))


def _keys(text: str) -> list[str]:
    """The words of a text with the white space before each, in the form they are stored:
    without the space if that is one space, else marked by a zero character unless they
    begin with a line feed."""
    if "\0" in text or any(c in text for c in _OTHER_SPACE):
        return ["\0" + text]
    words = _WORDS.findall(text)
    return [w[1:] if w[0] == " " and len(w) > 1 and w[1] not in " \n" else "\0" + w for w in words]


def _distinct_keys(texts: list[str]) -> tuple[list[str], np.ndarray, list[int]]:
    """The distinct words of all texts as ``_keys`` gives them, the place among these of
    every word in order, and the number of words of each text."""
    parts, sizes = [pa.array([], pa.string())], []
    for plain, group in groupby(texts, _is_plain):
        if plain:
            group = ["\0" + t.replace("\n", " \n") for t in group]
            sizes += [t.count(" ") + 1 for t in group]
            parts += [pc.split_pattern(pa.array([" ".join(group)]), " ").flatten()]
        else:
            keys = [_keys(t) for t in group]
            sizes += map(len, keys)
            parts.append(pa.array([k for words in keys for k in words], pa.string()))
    found = pa.concat_arrays(parts).dictionary_encode()
    return found.dictionary.to_numpy(zero_copy_only=False).tolist(), found.indices.to_numpy(), sizes


def _word(key: str) -> str:
    return key[1:] if key[0] == "\0" else key if key[0] == "\n" else " " + key


class SubwordEncoder:
    """Turns texts into ids with ``encode_batch``, a function from texts to lists of ids."""

    def __init__(self, encode_batch: Callable[[list[str]], list[list[int]]], vocabulary: int):
        self.encode_batch = encode_batch
        self.vocabulary = vocabulary
        self._slots: dict[str, int] = {}
        self._ids = np.zeros(1 << 20, np.uint32)
        self._ends = np.zeros(1 << 18, np.int64)  # end of each slot's ids; slot 0 is empty
        self._used = 1

    def _store(self, words: list[str]) -> None:
        lists = self.encode_batch([_word(w) for w in words])
        flat = np.fromiter(chain.from_iterable(lists), np.uint32)
        start = self._ends[self._used - 1]
        while start + len(flat) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        while self._used + len(words) > len(self._ends):
            self._ends = np.concatenate([self._ends, np.zeros_like(self._ends)])
        self._ids[start : start + len(flat)] = flat
        ends = start + np.cumsum([len(ids) for ids in lists])
        self._ends[self._used : self._used + len(words)] = ends
        self._slots.update(zip(words, range(self._used, self._used + len(words))))
        self._used += len(words)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text, as unsigned 32-bit values."""
        keys, places, counts = _distinct_keys(texts)
        known, get = self._used, self._slots.get
        slots = np.array([get(k, 0) for k in keys], np.int64)
        missing = np.flatnonzero(slots == 0)
        new = [keys[i] for i in missing]
        if new:
            self._store(new)
            slots[missing] = np.arange(known, self._used)
        at = slots[places]
        starts = self._ends[at - 1]
        sizes = self._ends[at] - starts
        ends = np.cumsum(sizes)
        ids = self._ids[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
        bounds = np.r_[0, ends][np.cumsum([0, *counts])]
        out = [ids[lo:hi] for lo, hi in zip(bounds, bounds[1:])]
        if self._used > REMEMBERED_WORDS:  # keep what was known before this batch
            for word in new:
                del self._slots[word]
            self._used = known
        return out


@cache
def tokenizer_file(path: str) -> SubwordEncoder:
    """The encoder of a tokenizers-library file; one per worker process and path. Names of
    special tokens inside a text are ordinary text."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    def encode_all(texts: list[str]) -> Iterator[list[int]]:
        for at in range(0, len(texts), 20_000):
            yield from (e.ids for e in tokenizer.encode_batch_fast(texts[at : at + 20_000], add_special_tokens=False))

    separator = next(encode_all([SEPARATOR]))

    def encode_batch(words: list[str]) -> list[list[int]]:
        ids: list = [None] * len(words)
        together = [i for i, w in enumerate(words) if _JOINABLE(w)] if len(separator) == 1 else []
        groups = [together[at : at + JOINED_WORDS] for at in range(0, len(together), JOINED_WORDS)]
        for group, found in zip(groups, encode_all(["".join([words[i] + SEPARATOR for i in group]) for group in groups])):
            at = 0
            for i in group:
                end = found.index(separator[0], at)
                ids[i], at = found[at:end], end + 1
        alone = [i for i, x in enumerate(ids) if x is None]
        for i, found in zip(alone, encode_all([words[i] for i in alone])):
            ids[i] = found
        return ids

    return SubwordEncoder(encode_batch, tokenizer.get_vocab_size())
