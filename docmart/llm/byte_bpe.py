"""Byte-level BPE encoding in linear time, and decoding.

Merging pair by pair takes quadratic time on long pieces. Instead, the longest vocabulary entry at
a position is tried first (found in a trie of the entries, whose bytes are mapped to Latin-1) and
shortened, or the previous token taken back, until every two neighbours are compatible: merging
would not have joined or cut them differently. Such an encoding is unique and equals the one by
merges. What was learned about neighbours and short words is remembered.
"""

from __future__ import annotations

import array
import base64
import functools
import os
import re

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space before a character that isn't white space always begins a piece of SPLIT.
_CUT = re.compile(r" (?=\S)")
_WIDE = re.compile(r" (?:\s|$)")
MEMO_ENTRIES = 200_000
PAIRS = 500_000
MEMO_LENGTH = 40
_MARKS = ".,;:!?"


def read_vocabulary(path: str | None = None) -> bytes:
    """The content of a rank file (lines of base64 token and rank); by default the multilingual
    one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return f.read()


class _Memo(dict):
    """Encodings of short chunks as packed ids. When full, it starts anew and keeps one earlier
    generation to take from, so memory is bounded and common words stay."""

    def __init__(self, bpe: ByteBpe, lead: str):
        super().__init__()
        self.bpe, self.lead, self.earlier = bpe, lead, {}

    def __missing__(self, chunk: str) -> bytes:
        ids = self.earlier.get(chunk)
        if ids is None:
            word = chunk.rstrip(_MARKS)
            if not word.isalpha():
                ids = self.bpe.encode_chunk(self.lead + chunk)
            elif word == chunk:
                ids = self.bpe.encode_word(self.lead + chunk)
            else:
                ids = self[word] + self.bpe.encode_word(chunk[len(word):])
        if len(chunk) <= MEMO_LENGTH:
            if len(self) >= MEMO_ENTRIES:
                self.earlier = dict(self)
                self.clear()
            self[chunk] = ids
        return ids


class _Followers(dict):
    """Which tokens may follow one token, found out when first asked."""

    def __init__(self, bpe: ByteBpe, left: int):
        super().__init__()
        self.bpe, self.left = bpe, left

    def __missing__(self, right: int) -> bool:
        self.bpe.note_pair()
        self[right] = fits = self.bpe.compatible(self.left, right)
        return fits


class ByteBpe:
    """An encoder and decoder for one vocabulary of byte strings and their merge ranks."""

    def __init__(self, vocabulary: bytes, split: str = SPLIT):
        entries = (line.split() for line in vocabulary.splitlines() if line)
        self.rank = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.token = {rank: token for token, rank in self.rank.items()}
        tokens = [self.token.get(r, b"") for r in range(max(self.token) + 1)]
        self.content = np.frombuffer(b"".join(tokens), np.uint8)
        self.ends = np.concatenate([[0], np.cumsum([len(t) for t in tokens])])
        self.split = regex.compile(split)
        #: The two tokens whose merge makes a token; a single byte has none.
        self.halves: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        self._find_merges()
        self.size = list(map(len, tokens))
        self.shorter = [self._longest_prefix(t[:-1]) for t in tokens]
        self.most = max(self.size)
        self.trie = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for r in self.reachable:
            self.trie.add_word(self.token[r].decode("latin-1"), r)
        #: The longest entry that begins a path of the trie.
        self.longest: dict[str, int] = {}
        self.followers = [_Followers(self, r) for r in range(len(tokens))]
        self.pairs = 0
        self.first, self.later = _Memo(self, ""), _Memo(self, " ")

    def note_pair(self) -> None:
        """Bounds what is remembered about pairs."""
        self.pairs += 1
        if self.pairs > PAIRS:
            self.pairs = 0
            for f in self.followers:
                f.clear()

    def _find_merges(self) -> None:
        self.reachable: set[int] = set()
        for r in sorted(self.token):
            token = self.token[r]
            if len(token) == 1:
                self.reachable.add(r)
                continue
            for k in range(1, len(token)):
                pair = self.rank.get(token[:k], r), self.rank.get(token[k:], r)
                if max(pair) < r and self.reachable.issuperset(pair) and self.compatible(*pair):
                    self.merged[pair], self.halves[r] = r, pair
                    self.reachable.add(r)
                    break

    def _longest_prefix(self, token: bytes) -> int | None:
        ranks = (self.rank.get(token[:k]) for k in range(len(token), 0, -1))
        return next((r for r in ranks if r in self.reachable), None)

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging leaves these two tokens side by side: undoes merges at their border,
        the latest first, and looks for an earlier merge across it."""
        limit = 1 << 62
        while True:
            if self.merged.get((left, right), limit) < limit:
                return False
            if left > right:
                limit, halves = left, self.halves.get(left)
                if halves:
                    left = halves[1]
                    continue
                limit, halves = right + 1, self.halves.get(right)
                if not halves:
                    return True
                right = halves[0]
            else:
                limit, halves = right + 1, self.halves.get(right)
                if halves:
                    right = halves[0]
                    continue
                limit, halves = left, self.halves.get(left)
                if not halves:
                    return True
                left = halves[1]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece of the split pattern."""
        whole = self.rank.get(piece)
        if whole is not None:
            return [whole]
        text, size, longest, path = piece.decode("latin-1"), self.size, self.longest, self.trie.longest_prefix
        out: list[int] = []
        dead: set[int] = set()
        at, token, fits = 0, -1, None
        while True:
            if token < 0:
                rest = text[at:at + self.most]
                rest = rest[:path(rest)]
                token = longest.get(rest, -1)
                if token < 0:
                    token = longest[rest] = self._longest_prefix(rest.encode("latin-1"))
            end = at + size[token]
            if (fits is None or fits[token]) and end not in dead:
                out.append(token)
                if end == len(text):
                    return out
                fits = self.followers[token]
                at, token = end, -1
            elif self.shorter[token] is not None:
                token = self.shorter[token]
            else:
                dead.add(at)
                token = out.pop()
                at -= size[token]
                fits = self.followers[out[-1]] if out else None

    def encode_word(self, piece: str) -> bytes:
        """Packed ids of a text that is one piece."""
        return array.array("i", self.encode_piece(piece.encode("utf-8", "replace"))).tobytes()

    def encode_chunk(self, chunk: str) -> bytes:
        """Packed ids of a text of any pieces."""
        return b"".join(map(self.encode_word, self.split.findall(chunk)))

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text; none for a missing or empty one."""
        text = text or ""
        chunks = _CUT.split(text) if _WIDE.search(text) else text.split(" ")
        packed = self.first[chunks[0]] + b"".join(map(self.later.__getitem__, chunks[1:]))
        return np.frombuffer(packed, dtype=np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for: each token's stretch of all tokens' bytes, one after another."""
        size = self.ends[ids + 1] - self.ends[ids]
        shift = self.ends[ids] - np.cumsum(size) + size
        return self.content[np.repeat(shift, size) + np.arange(int(size.sum()))].tobytes()


@functools.lru_cache(maxsize=2)
def _bpe(vocabulary: bytes) -> ByteBpe:
    return ByteBpe(vocabulary)


def encode(text: Column, vocabulary: bytes) -> Column:
    """Token ids of a text column as array<int>, without special tokens."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        bpe = _bpe(vocabulary)
        rows = [bpe.encode(t.as_py()) for t in texts]
        offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows], dtype=np.int64)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                        pa.array(np.concatenate([np.empty(0, np.int32), *rows])))

    return ids(text)


def decode(ids: Column, vocabulary: bytes) -> Column:
    """The bytes of a column of token ids; a missing list stays missing."""

    @F.arrow_udf("binary")
    def text(lists: pa.Array) -> pa.Array:
        bpe = _bpe(vocabulary)
        return pa.array([None if not x.is_valid else bpe.decode(x.values.to_numpy()) for x in lists], pa.binary())

    return text(ids)
