"""Words and word hashes of many texts at once, for use inside Spark tasks.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Texts are handled as UTF-8 bytes, so lowering them
changes A to Z only. Words get 64-bit hashes computed eight bytes at a time
over a whole chunk of texts, which keeps a pass over a corpus near the cost of
reading it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np

CHUNK_BYTES = 2_000_000

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], np.uint64)
_M1, _M2, _M3 = (np.uint64(x) for x in
                 (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
_S30, _S27, _S31 = np.uint64(30), np.uint64(27), np.uint64(31)
_LONG_WORD = 512


def mix(x: np.ndarray) -> np.ndarray:
    """The finishing step of splitmix64: every input bit affects every output bit."""
    x = (x ^ (x >> _S30)) * _M2
    x = (x ^ (x >> _S27)) * _M3
    return x ^ (x >> _S31)


@dataclass
class Words:
    """The words of a chunk of texts, in order.

    ``data`` holds the chunk's bytes; word i is ``data[starts[i]:ends[i]]`` with
    hash ``hashes[i]``; text t owns words ``bounds[t]`` to ``bounds[t + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.ends[i]]


def split_words(texts: Sequence[bytes]) -> Words:
    """Words and hashes of ``texts``; an empty text has no words."""
    data = b"\n".join(texts) + b"\n"
    buf = np.frombuffer(data, np.uint8)
    blank = _BLANK[buf]
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    if not blank[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[::2], edges[1::2]
    firsts = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    return Words(data, starts, ends, hash_spans(data, starts, ends),
                 np.searchsorted(starts, firsts))


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte runs ``data[starts[i]:ends[i]]``."""
    padded = data + bytes(8)
    eights = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix(lengths.astype(np.uint64) * _M1)
    active = np.arange(len(starts))
    at = 0
    while len(active) and at < _LONG_WORD:
        left = np.minimum(lengths[active] - at, 8)
        hashes[active] = mix((hashes[active] ^ (eights[starts[active] + at] & _KEEP[left])) * _M1)
        at += 8
        active = active[lengths[active] > at]
    for i in active:
        hashes[i] = int.from_bytes(blake2b(data[starts[i]:ends[i]], digest_size=8).digest(), "big")
    return hashes


def chunks(texts: Sequence[bytes | None], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """``texts`` in order as (first index, texts) of up to ``limit`` bytes; null becomes empty.

    A text above the limit forms a chunk of its own and is never cut.
    """
    first, held, size = 0, [], 0
    for i, t in enumerate(texts):
        t = t or b""
        if held and size + len(t) > limit:
            yield first, held
            first, held, size = i, [], 0
        held.append(t)
        size += len(t)
    if held:
        yield first, held


def windows(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each ``width``-word window and the index of its first word.

    Windows never span two texts. A text with fewer words has none.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    out = hashes[:n].copy()
    for j in range(1, width):
        out = out * _M2 + hashes[j:j + n]
    last = np.repeat(bounds[1:], np.diff(bounds))[:n]
    at = np.flatnonzero(np.arange(n) + width <= last)
    return mix(out[at]), at
