"""Ranked lexical search: the best-scoring texts for each of a set of queries.

Each task lays its texts and the queries' terms out as a grid, one row a term,
one column a text, the cell holding what the term adds to the text's score. A
K2-treap stores the grid: halving both sides again and again gives a quadtree
of which only cells with content are kept, each with the highest impact inside.
For a query, the paths of its terms' rows descend together over ranges of
texts. The sum of the highest impacts bounds the score of every text in a range,
so the ranges that may hold the best texts are opened first and the others
never.

Scores are whole numbers. A term that df of N texts hold weighs
w = floor(1000 ln((2N + 2) / (2df + 1))); a text of n terms, where all have L,
scores w * (10^9 tf div (1000 tf + 12 m)) with m = 75 + 25 n N div L for each
query term, repeats included.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierkit.llm.words import chunks, hash_spans

# Terms are runs of ASCII letters, digits and all bytes beyond ASCII.
IN_TERM = np.zeros(256, bool)
IN_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

CHUNK_BYTES = 16_000_000
# Queries are sent to the executors in blocks of so many bytes of text, each searched in a pass of its own.
QUERY_BYTES = 4_000_000
RANGES_AT_ONCE = 128
NO_KEY = np.iinfo(np.int64).max


def read_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, text): the 64-bit hash of every term, A to Z lowered, and the index of its text."""
    data = b"\n".join(texts).lower() + b"\n"
    inside = IN_TERM[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    firsts = np.cumsum([0] + [len(t) + 1 for t in texts])
    return hash_spans(data, edges[::2], edges[1::2]), np.searchsorted(firsts, edges[::2], "right") - 1


def postings(texts: list[bytes], terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(lengths, row, text, tf): terms of each text, and how often it holds each of the sorted hashes ``terms``."""
    hashes, text = read_terms(texts)
    row = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    known = terms[row] == hashes
    cells, tf = np.unique(row[known] * len(texts) + text[known], return_counts=True)
    return np.bincount(text, minlength=len(texts)), cells // len(texts), cells % len(texts), tf


def _spread(bits: np.ndarray) -> np.ndarray:
    """Numbers below 2^32 with a zero put before each bit."""
    bits = bits.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        bits = (bits | bits << np.uint64(shift)) & np.uint64(mask)
    return bits


class ImpactTreap:
    """A grid of impacts as a quadtree of its non-empty cells, each with the highest impact inside.

    Cells of all levels share one numbering. ``inner[cell, quadrant]`` is the
    cell inside, or the last, empty cell. Level 0 holds single texts and terms.
    """

    def __init__(self, rows: np.ndarray, cols: np.ndarray, impacts: np.ndarray, width: int, height: int):
        self.width = width
        self.levels = max(width - 1, height - 1, 1).bit_length()
        codes = _spread(rows) << np.uint64(1) | _spread(cols)
        order = np.argsort(codes)
        codes, highest = codes[order], impacts[order]
        tops, inner, first = [highest], [np.full((len(codes), 4), -1)], 0
        for _ in range(self.levels):
            above = codes >> np.uint64(2)
            starts = np.flatnonzero(np.diff(above, prepend=above[:1] + np.uint64(1)))
            within = np.full((len(starts), 4), -1)
            within[np.repeat(np.arange(len(starts)), np.diff(starts, append=len(above))),
                   (codes & np.uint64(3)).astype(np.int64)] = first + np.arange(len(codes))
            first += len(codes)
            codes, highest = above[starts], np.maximum.reduceat(highest, starts)
            tops.append(highest)
            inner.append(within)
        self.root = first
        self.highest = np.concatenate([*tops, [0]])
        self.inner = np.concatenate([*inner, np.full((1, 4), -1)])
        self.inner[self.inner < 0] = len(self.highest) - 1

    def best(self, rows: np.ndarray, times: np.ndarray, keys: np.ndarray, k: int,
             known: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """``known`` (-score, key) pairs and those of this grid, cut to the ``k`` least.

        ``rows`` are the query's terms, ``times`` their repeats; ``keys`` names the columns, in ascending order.
        """
        upper = rows[:, None] >> np.arange(self.levels) & 1
        bound = np.array([self.highest[self.root] * times.sum()])
        col, level, cells = np.zeros(1, np.int64), np.full(1, self.levels), np.full((1, len(rows)), self.root)
        while len(bound):
            if len(known) == k:
                score, key = -known[-1][0], known[-1][1]
                open_ = (bound > score) | ((bound == score) & (keys[col << level] < key))
            else:
                open_ = bound > 0
            bound, col, level, cells = bound[open_], col[open_], level[open_], cells[open_]
            if not len(bound):
                break
            now = np.zeros(len(bound), bool)
            now[np.argpartition(-bound, min(RANGES_AT_ONCE, len(bound)) - 1)[:RANGES_AT_ONCE]] = True
            below = level[now] - 1
            quadrant = upper[:, below].T * 2
            halves = []
            for side in (0, 1):
                inside = self.inner[cells[now], quadrant + side]
                half = col[now] * 2 + side
                halves.append((self.highest[inside] @ times, half, below, inside))
            fresh = [np.concatenate(pair) for pair in zip(*halves)]
            fresh = [x[(fresh[0] > 0) & (fresh[1] << fresh[2] < self.width)] for x in fresh]
            single = fresh[2] == 0
            if single.any():
                known = sorted(known + list(zip((-fresh[0][single]).tolist(), keys[fresh[1][single]].tolist())))[:k]
            bound, col, level, cells = (np.concatenate((old[~now], new[~single]))
                                        for old, new in zip((bound, col, level, cells), fresh))
        return known


def _counts(texts: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """(N, L, df): texts with a term, terms of all texts, and texts that hold each of ``terms``."""
    shared = texts.sparkSession.sparkContext.broadcast(terms)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(shared.value) + 2, np.int64)
        for batch in batches:
            for _, chunk in chunks(batch["text"], CHUNK_BYTES):
                lengths, row, _, _ = postings(chunk, shared.value)
                total[:-2] += np.bincount(row, minlength=len(shared.value))
                total[-2:] += (lengths > 0).sum(), lengths.sum()
        at = np.flatnonzero(total)
        yield pd.DataFrame({"at": at, "n": total[at]})

    total = np.zeros(len(terms) + 2, np.int64)
    for at, n in texts.select("text").mapInPandas(counted, "at long, n long").groupBy("at").agg(F.sum("n")).collect():
        total[at] = n
    return int(total[-2]), int(total[-1]), total[:-2]


def _search(texts: DataFrame, queries: list[tuple], k: int) -> DataFrame:
    """(item, key, score): the ``k`` best texts of each task for a block of (item, text) queries."""
    asked = [Counter(read_terms([(text or "").encode()])[0].tolist()) for _, text in queries]
    terms = np.array(sorted(set().union(*asked)), np.uint64)
    if not len(terms):
        return texts.sparkSession.createDataFrame([], "item long, key long, score long")
    n_texts, n_terms, df = _counts(texts, terms)
    weights = np.array([floor(1000 * log((2 * n_texts + 2) / (2 * int(d) + 1))) for d in df])
    # Terms of like weight lie side by side, which keeps the bounds of ranges close.
    place = np.empty(len(terms), np.int64)
    place[np.argsort(-weights, kind="stable")] = np.arange(len(terms))
    rows = [(place[np.searchsorted(terms, np.array(list(a), np.uint64))], np.array(list(a.values()))) for a in asked]
    shared = texts.sparkSession.sparkContext.broadcast((terms, weights, place, rows))

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms, weights, place, rows = shared.value
        best: list[list[tuple[int, int]]] = [[] for _ in rows]
        for batch in batches:
            keys = batch["key"].to_numpy(np.int64)
            for first, chunk in chunks(batch["text"], CHUNK_BYTES):
                order = np.argsort(keys[first:first + len(chunk)], kind="stable")
                lengths, row, text, tf = postings([chunk[i] for i in order], terms)
                if not len(row):
                    continue
                m = 75 + 25 * lengths[text] * n_texts // n_terms
                treap = ImpactTreap(place[row], text, weights[row] * (1_000_000_000 * tf // (1000 * tf + 12 * m)),
                                    len(chunk), len(terms))
                for i, (of, times) in enumerate(rows):
                    if len(of):
                        best[i] = treap.best(of, times, keys[first:first + len(chunk)][order], k, best[i])
        hits = [(i, key, -score) for i, part in enumerate(best) for score, key in part]
        yield pd.DataFrame(hits, columns=["item", "key", "score"], dtype=np.int64)

    return texts.mapInPandas(found, "item long, key long, score long")


def _blocks(queries: DataFrame) -> Iterator[list[tuple]]:
    held, size = [], 0
    for query in queries.toLocalIterator():
        held.append(tuple(query))
        size += len(query[1] or "") + 100
        if size > QUERY_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def search(docs: DataFrame, items: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text",
           item: str = "item_id", query: str = "text") -> DataFrame:
    """The ``k`` best texts for each item: ``item``, rank, ``key``, score; equal scores by ascending key.

    Only scores above 0 count, so null and empty texts are never found and null
    and empty queries find nothing. Keys are whole numbers, null ones last.
    Repeated texts are found as often as they occur; equal items are asked once,
    and items that share a name but not a text keep their own ranks.
    """
    texts = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"),
                        F.col(text).cast("binary").alias("text"))
    place = Window.partitionBy("item").orderBy(F.desc("score"), "key")
    spark, name = docs.sparkSession, items.schema[item]
    results = []
    for block in _blocks(items.select(item, query).distinct()):
        names = spark.createDataFrame([(i, q[0]) for i, q in enumerate(block)],
                                      f"item long, name {name.dataType.simpleString()}")
        results.append(_search(texts, block, k).withColumn("rank", F.row_number().over(place))
                       .filter(F.col("rank") <= k).join(names, "item")
                       .select(F.col("name").alias(item), "rank", F.nullif("key", F.lit(NO_KEY)).alias(key), "score"))
    if not results:
        return spark.createDataFrame([], f"{item} {name.dataType.simpleString()}, rank int, {key} long, score long")
    return reduce(DataFrame.union, results)
