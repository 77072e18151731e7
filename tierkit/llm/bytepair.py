"""Byte-pair encoding and decoding of whole texts with a public tokeniser's vocabulary.

A merge list says in which order neighbouring tokens join. Instead of joining
pairs step by step, the encoder looks up the longest token that starts at each
byte with an Aho-Corasick automaton and lays tokens from left to right. A token
may follow another only if encoding the two side by side would keep them apart;
that is the pair-compatibility table, filled as pairs occur. Where no token may
follow, the last one is taken back and a shorter one tried. A byte where the
rest can't be finished is never tried again, so the time grows with the length
of the text. Decoding copies each token's bytes out of one buffer by an offset
table.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache
from math import inf
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

# The split pattern of byte-level vocabularies: tokens never span two of its matches.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Code points too new for the pattern's character tables; the tokeniser's own splitter knows them.
UNKNOWN = regex.compile(r"\p{Cn}")

REMEMBERED_PIECES = 150_000
REMEMBERED_PAIRS = 60_000
LONGEST_REMEMBERED = 64
IDS_AT_ONCE = 100_000
TEXTS_AT_ONCE = 200


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file, as letter to byte.

    Printable bytes stand for themselves, the others for the letters from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Remembered(dict):
    """Results of a function by key: the latest ``limit`` at least, and twice as many at most."""

    def __init__(self, compute: Callable, limit: int):
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, key):
        result = self.older.get(key)
        if result is None:
            result = self.compute(key)
        if len(key) <= LONGEST_REMEMBERED:
            if len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
            self[key] = result
        return result


class Vocabulary:
    """Tokens and decoder of a vocabulary file in the JSON form of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            stored = json.load(f)
        letters = byte_letters()
        self.bytes_of = {i: bytes(letters[c] for c in t) for t, i in stored["model"]["vocab"].items()}
        self.special = {a["content"]: a["id"] for a in stored["added_tokens"]}
        if any(a["single_word"] or a["lstrip"] or a["rstrip"] for a in stored["added_tokens"]):
            raise ValueError(f"{path}: added tokens that take in their surroundings are not supported")
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        size = max(self.bytes_of) + 1
        self.lengths = [len(self.bytes_of.get(i, b"")) for i in range(size)]
        self.offsets = np.concatenate(([0], np.cumsum(self.lengths)))
        self.buffer = np.frombuffer(b"".join(self.bytes_of.get(i, b"") for i in range(size)), np.uint8)
        self._read(path, stored["model"])

    def _read(self, path: str, model: dict) -> None:
        """Takes what else is needed from the file."""

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that aren't UTF-8 become replacement characters."""
        out = []
        for first in range(0, len(ids), IDS_AT_ONCE):
            part = ids[first:first + IDS_AT_ONCE]
            starts = self.offsets[part]
            lengths = self.offsets[part + 1] - starts
            ends = np.cumsum(lengths)
            out.append(self.buffer[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])].tobytes())
        return b"".join(out).decode("utf-8", "replace")


class BytePairs(Vocabulary):
    """Encoder and decoder of one vocabulary file."""

    def _read(self, path: str, model: dict) -> None:
        ids = model["vocab"]
        self.rank: dict[tuple[int, int], int] = {}
        self.born, self.parts = {}, {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, whole = (ids[left], ids[right]), ids[left + right]
            self.rank[pair] = rank
            if whole in self.born or max(self.born.get(p, -1) for p in pair) >= rank:
                raise ValueError(f"{path}: merge {rank} is repeated or comes before its parts")
            self.born[whole], self.parts[whole] = rank, pair
        by_length = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self.specials = regex.compile("(" + "|".join(by_length) + ")") if by_length else None
        self.splitter = ByteLevel(add_prefix_space=False)
        self.compatible = Remembered(lambda pair: self._compatible(*pair), REMEMBERED_PAIRS)
        self.pieces = Remembered(self._ids, REMEMBERED_PIECES)
        self.id_of, self.tokens_from = {}, ahocorasick.Automaton()
        for i in sorted(set(self.bytes_of) - set(self.special.values())):
            # A token that its own bytes don't encode to never occurs in a result.
            if i not in self.parts or self._compatible(*self.parts[i], self.born[i]):
                self.id_of[self.bytes_of[i]] = i
                self.tokens_from.add_word(self.bytes_of[i][::-1].decode("latin-1"), i)
        self.tokens_from.make_automaton()
        self.shorter = {i: self._shorter(t) for t, i in self.id_of.items()}

    def _compatible(self, left: int, right: int, before: float = inf) -> bool:
        """Whether no merge up to rank ``before`` joins ``left`` and ``right`` across their border.

        Walks back through the merges that made the two. At each point their
        inner ends lie side by side until the next merge takes one of them up;
        equal merges happen from left to right.
        """
        left_until = right_until = before
        while True:
            joined = self.rank.get((left, right), inf)
            if joined < left_until and joined <= right_until:
                return False
            left_born, right_born = self.born.get(left, -1), self.born.get(right, -1)
            if left_born == right_born == -1:
                return True
            if left_born > right_born:
                left_until, left = left_born, self.parts[left][1]
            else:
                right_until, right = right_born, self.parts[right][0]

    def _shorter(self, token: bytes) -> int:
        """The longest token that ``token`` starts with, itself excepted; -1 if there is none."""
        return next((self.id_of[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.id_of), -1)

    def encode_piece(self, piece: bytes) -> list[int]:
        """The tokens of one match of ``PIECES``."""
        n = len(piece)
        whole = self.id_of.get(piece)
        if whole is not None or not n:
            return [whole] if n else []
        lengths, shorter, compatible = self.lengths, self.shorter, self.compatible
        # Matches that end at the same byte of the reversed piece come longest first.
        longest = [-1] * n
        for end, token in self.tokens_from.iter(piece[::-1].decode("latin-1")):
            if longest[~end] < 0:
                longest[~end] = token
        laid = [longest[0]]
        at = lengths[longest[0]]
        closed = bytearray(n + 1)
        token = longest[at]
        while at < n:
            end = at + lengths[token]
            if not closed[end] and (not laid or compatible[laid[-1], token]):
                laid.append(token)
                at = end
                if at < n:
                    token = longest[at]
                continue
            token = shorter[token]
            while token < 0:
                closed[at] = 1
                last = laid.pop()
                at -= lengths[last]
                token = shorter[last]
        return laid

    def _ids(self, piece: str) -> bytes:
        laid = self.encode_piece(piece.encode())
        return pack(f"<{len(laid)}i", *laid)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as 32-bit integers. Added tokens written out in the text get their id."""
        if self.specials and self.specials.search(text):
            parts = self.specials.split(text)
            return b"".join(np.array([self.special[p]], "<i4").tobytes() if i % 2 else self.encode(p)
                            for i, p in enumerate(parts))
        if text.isascii() or not UNKNOWN.search(text):
            pieces = PIECES.findall(text)
        else:
            pieces = [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]
        return b"".join(map(self.pieces.__getitem__, pieces))


@lru_cache(2)
def _loaded(kind: type[Vocabulary], name: str) -> Vocabulary:
    return kind(SparkFiles.get(name))


def encode_texts(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """The token ids of each whole text as an array, empty for an empty or null text.

    ``vocabulary`` is a file on the driver; Spark sends it to all executors.
    """
    spark.sparkContext.addFile(vocabulary)
    name = vocabulary.rsplit("/", 1)[-1]

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        pairs = _loaded(BytePairs, name)
        ids = [pairs.encode(t) for first in range(0, len(texts), TEXTS_AT_ONCE)
               for t in texts.slice(first, TEXTS_AT_ONCE).to_pylist()]
        ends = np.cumsum([0] + [len(i) // 4 for i in ids]).astype(np.int32)
        flat = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
        return pa.ListArray.from_arrays(pa.array(ends), flat)

    return encoded(F.coalesce(text, F.lit("")))


def decode_ids(spark: SparkSession, ids: Column, vocabulary: str) -> Column:
    """The text of each array of token ids, added tokens included; empty for null."""
    spark.sparkContext.addFile(vocabulary)
    name = vocabulary.rsplit("/", 1)[-1]

    @F.arrow_udf("string")
    def decoded(rows: pa.Array) -> pa.Array:
        tokens = _loaded(Vocabulary, name)
        flat, ends = rows.values.to_numpy(zero_copy_only=False), rows.offsets.to_numpy()
        return pa.array([tokens.decode(flat[a:b]) for a, b in zip(ends, ends[1:])], pa.string())

    # The coalesce also keeps ids computed in Python from being computed once more for this function.
    return decoded(F.coalesce(ids, F.array().cast("array<int>")))
