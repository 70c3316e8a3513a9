"""Token ids of whole texts by a tokenizers vocabulary, fast on repeated words.

Byte-level BPE never merges across the blank that starts a word, so a text
can be encoded word by word.  Natural text repeats its words; each worker
encodes a distinct word once and looks the rest up.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np

#: Characters encoded at a time, which bounds a worker's memory.
CHUNK_CHARS = 1_000_000
#: Characters of cached words after which a worker drops those that came up only once.
CACHE_CHARS = 6_000_000
#: New words encoded in one string; the library takes longer for each word of a long one.
JOINED_WORDS = 64

# A blank inside a run of white space is no safe place to cut, unless a word follows.
_UNSAFE_BLANK = re.compile(r"\s (?!\S)")
_SAFE_CUT = re.compile(r"(?<=\S)(?= )|(?= \S)")
# Marks a piece without a leading blank; no valid text holds a lone surrogate.
_BARE = "\ud800"


def tokenizer_json(path: str | None = None) -> str:
    """The vocabulary file's content, read once on the driver.

    ``path`` defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """Encodes texts as ``tokenizers`` does without special tokens."""

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        # A text with one of these is encoded as a whole, as they may change how their surroundings are cut.
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Byte-level vocabularies write a blank as U+0120.
        self.leads = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.leads[[i for piece, i in self.tokenizer.get_vocab().items() if piece[0] == "\u0120"]] = True
        self._clear()

    def _clear(self) -> None:
        self.codes: dict[str, int] = {}
        self.chars = 0
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)
        self.again = np.zeros(0, bool)  # whether a word came up after it was learnt

    def _keep(self, words: list[str], flat: np.ndarray, lengths: np.ndarray) -> None:
        self.starts = np.append(self.starts, len(self.pool) + np.cumsum(lengths) - lengths)
        self.lengths = np.append(self.lengths, lengths)
        self.pool = np.append(self.pool, flat)
        self.again = np.append(self.again, np.zeros(len(words), bool))
        self.codes.update(zip(words, range(len(self.codes), len(self.codes) + len(words))))
        self.chars += sum(map(len, words))

    def _known(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of cached words one after another, and where each word starts (with the end)."""
        lengths = self.lengths[codes]
        at = np.concatenate([[0], np.cumsum(lengths)])
        return self.pool[np.repeat(self.starts[codes] - at[:-1], lengths) + np.arange(at[-1])], at

    def _make_room(self) -> None:
        """Drop words that came up once, or all if the others fill most of the cache."""
        repeated = [w for w, again in zip(self.codes, self.again.tolist()) if again]
        flat, at = self._known(np.flatnonzero(self.again))
        self._clear()
        if sum(map(len, repeated)) <= CACHE_CHARS // 2:
            self._keep(repeated, flat, np.diff(at))

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts one after another, and how many each has."""
        ids = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate([np.zeros(0, np.uint32), *ids]), np.fromiter(map(len, ids), np.int64, len(ids))

    def _learn(self, words: list[str]) -> None:
        """Encode new words: plain ones together, as each starts at its blank; others one by one."""
        plain = [w for w in words if w[:1] != _BARE and w.strip() == w != ""]
        runs = [" " + " ".join(plain[i : i + JOINED_WORDS]) for i in range(0, len(plain), JOINED_WORDS)]
        flat, _ = self._ids(runs)
        starts = np.flatnonzero(self.leads[flat])
        if len(starts) == len(plain):
            lengths = np.diff(starts, append=len(flat))
        else:  # the vocabulary has blanks elsewhere
            flat, lengths = self._ids([" " + w for w in plain])
        if len(plain) < len(words):
            others = [w for w in words if w[:1] == _BARE or not w.strip() == w != ""]
            more, sizes = self._ids([w[1:] if w[:1] == _BARE else " " + w for w in others])
            plain, flat, lengths = plain + others, np.append(flat, more), np.append(lengths, sizes)
        self._keep(plain, flat, lengths)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and where each text starts (with the end)."""
        words: list[str] = []
        ends = [0]
        for text in texts:
            if any(s in text for s in self.special):
                words.append(_BARE + text)
            elif _UNSAFE_BLANK.search(text):
                words += [p[1:] if p[0] == " " else _BARE + p for p in _SAFE_CUT.split(text) if p]
            elif text:
                first = len(words)
                words += text.split(" ")
                if words[first]:
                    words[first] = _BARE + words[first]
                else:
                    del words[first]
            ends.append(len(words))
        if self.chars > CACHE_CHARS:
            self._make_room()
        codes = np.fromiter(map(self.codes.get, words, repeat(-1)), np.int64, len(words))
        self.again[codes[codes >= 0]] = True
        if len(new := np.flatnonzero(codes < 0)):
            unknown = [words[i] for i in new.tolist()]
            self._learn(list(dict.fromkeys(unknown)))
            codes[new] = [self.codes[w] for w in unknown]
        ids, at = self._known(codes)
        return ids, at[ends]


_ENCODERS: dict[int, WordEncoder] = {}


def encoder(vocabulary: str) -> WordEncoder:
    """This worker's encoder for the vocabulary; reused by its later tasks."""
    key = hash(vocabulary)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(vocabulary)
    return _ENCODERS[key]


def text_chunks(texts: list[str | None], chars: int = CHUNK_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Runs of whole texts of about ``chars`` characters with their first index; null is empty."""
    first, run, size = 0, [], 0
    for i, text in enumerate(texts):
        run.append(text or "")
        size += len(run[-1])
        if size >= chars:
            yield first, run
            first, run, size = i + 1, [], 0
    if run:
        yield first, run
