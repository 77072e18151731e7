"""Exact classes of texts whose word shingles overlap, by an indexed set join.

Every text is the set of its five-word shingles. Two texts link when their
sets have a Jaccard similarity of at least ``PERCENT``. Sets that link share a
shingle among the first few of each under one order of all shingles, so only
those prefixes are indexed, frequent shingles last.

Set relations spare most of the work:

* Equal sets are one set. Lists of the index are ordered, and an entry is
  skipped when its size or its position in its set leaves too few shingles to
  reach the threshold.
* First every list joins its sets to one leader. Similar sets then inherit one
  class, and the second round compares only sets of different classes, for the
  pairs that the leaders did not answer.

Nothing is sampled or capped: every pair that could link is either checked
exactly or already known to share a class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierkit.llm.words import chunks, mix, split_words, windows
from tierkit.operators.reach import connected_components
from tierkit.session import checkpoint_root

WIDTH = 5
PERCENT = 80
# Shingles ranked as frequent, most frequent first: 8 MB at most. Their order
# decides only how much is compared, never what links.
FREQUENT = 1_000_000
# A list is led by the set that holds its shingle earliest: with the fewest
# shingles of its own, it lies nearest to the middle of a class. Ties fall in one
# of so many random orders, so a set missed by one leader can link to another.
LEADERS = 8
# Bits of the map that keeps texts without a partner where they are: 8 MB. Two
# texts on one bit only move a text in vain.
MARKS = 1 << 26
_BLOCK = 3_000_000


def shingle_sets(texts: list[bytes | None], width: int = WIDTH) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, ASCII letters lowered.

    A text with fewer than ``width`` words has its whole sequence as its one
    shingle; a text without words has none.
    """
    for _, chunk in chunks(texts):
        words = split_words([t.lower() for t in chunk])
        hashes, at = windows(words.hashes, words.bounds, width)
        cuts = np.searchsorted(at, words.bounds)
        for t in range(len(chunk)):
            lo, hi = words.bounds[t], words.bounds[t + 1]
            if hi - lo >= width:
                own = np.sort(hashes[cuts[t]:cuts[t + 1]])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif hi > lo:
                whole = np.array([hi - lo], np.uint64)
                for h in words.hashes[lo:hi]:
                    whole = mix(whole ^ h) * np.uint64(3)
                yield whole
            else:
                yield np.empty(0, np.uint64)


def least_overlap(total: np.ndarray | int, percent: int = PERCENT) -> np.ndarray | int:
    """The fewest common shingles that link two sets of ``total`` shingles together."""
    return -(-percent * total // (100 + percent))


def _set_name(shingles: np.ndarray) -> int:
    """One number for a set, equal for equal sets only (up to chance in 2^64)."""
    if not len(shingles):
        return 0
    total = np.array([mix(shingles ^ np.uint64(len(shingles))).sum(dtype=np.uint64)])
    return int(mix(total).view(np.int64)[0])


def count_sketch(shingles: np.ndarray) -> np.ndarray:
    """How many shingles of a set fall to each of 64 or more counters, four to eight a counter."""
    counters = 1 << max(6, (len(shingles) // 8).bit_length())
    return np.bincount((shingles & np.uint64(counters - 1)).astype(np.int64), minlength=counters).astype(np.int32)


def may_link(a: np.ndarray, b: np.ndarray, percent: int = PERCENT) -> bool:
    """Whether two sets can reach the threshold by their sketches; true for every pair that does.

    Common shingles fall to the same counter, so the lower counts add up to the
    overlap at least. The longer sketch is folded to the length of the shorter.
    """
    width = min(len(a), len(b))
    a, b = a.reshape(-1, width).sum(axis=0), b.reshape(-1, width).sum(axis=0)
    return bool(np.minimum(a, b).sum() >= least_overlap(a.sum() + b.sum(), percent))


def _repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Shingles that several texts of a block hold, with their number."""
    def counted(held: list[np.ndarray]) -> pd.DataFrame:
        shingles, n = np.unique(np.concatenate(held), return_counts=True)
        return pd.DataFrame({"shingle": shingles[n > 1].view(np.int64), "n": n[n > 1]})

    held, size, seen = [], 0, set()
    for b in batches:
        for s in shingle_sets(list(b["text"])):
            name = _set_name(s)
            if name not in seen:
                seen.add(name)
                held.append(s)
                size += len(s)
            if size > _BLOCK:
                yield counted(held)
                held, size, seen = [], 0, set()
    if held:
        yield counted(held)


def frequent_shingles(texts: DataFrame, limit: int = FREQUENT) -> np.ndarray:
    """Up to ``limit`` shingles that recur within blocks of texts, most frequent first.

    A shingle of f texts shows up once f is a few times the square root of the
    number of blocks, so only short lists can escape.
    """
    rows = (texts.mapInPandas(_repeated, "shingle long, n long")
            .groupBy("shingle").agg(F.sum("n").alias("n")).filter("n >= 4")
            .orderBy(F.desc("n"), "shingle").limit(limit).select("shingle").toPandas())
    return rows["shingle"].to_numpy(np.int64).view(np.uint64)


def _prefixes(texts: DataFrame, frequent: np.ndarray, percent: int) -> DataFrame:
    """(id, copy, n_shingles, name, prefix, sketch) of each text; only the first of equal sets of a task has the last two."""
    order = np.argsort(frequent)
    known, rank = frequent[order], len(frequent) - order

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for b in batches:
            sizes, names, prefixes, sketches = [], [], [], []
            for s in shingle_sets(list(b["text"])):
                name = _set_name(s)
                prefix, sketch = np.empty(0, np.int64), None
                if len(s) and name not in seen:
                    seen.add(name)
                    sketch = count_sketch(s)
                    if len(known):
                        at = np.minimum(np.searchsorted(known, s), len(known) - 1)
                        s = s[np.argsort(np.where(known[at] == s, rank[at], 0), kind="stable")]
                    prefix = s[:len(s) - -(-percent * len(s) // 100) + 1].view(np.int64)
                sizes.append(len(s))
                names.append(name)
                prefixes.append(prefix)
                sketches.append(sketch)
            yield pd.DataFrame({"id": b["id"], "copy": b["copy"], "n_shingles": sizes, "name": names, "prefix": prefixes,
                                "sketch": pd.Series(sketches, dtype=object)})

    kind = texts.schema["id"].dataType.simpleString()
    return texts.withColumn("copy", F.xxhash64("text")).mapInPandas(
        cut, f"id {kind}, copy long, n_shingles long, name long, prefix array<long>, sketch array<int>")


def _fits(n1, at1, n2, at2, percent: int):
    """Whether sets whose first common shingle stands at these places can still link."""
    return np.minimum(n1 - at1, n2 - at2) >= least_overlap(n1 + n2, percent)


def _with_leader(percent: int):
    """Rows grouped by shingle: each later set of a list beside the list's first."""
    fields = ["shingle", "name", "n", "at"]

    def lead(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first: np.ndarray | None = None
        for b in batches:
            rows = b[fields].to_numpy(np.int64)
            if not len(rows):
                continue
            if first is not None:
                rows = np.vstack([first, rows])
            begins = np.concatenate(([True], rows[1:, 0] != rows[:-1, 0]))
            leader = rows[np.maximum.accumulate(np.where(begins, np.arange(len(rows)), 0))]
            first = leader[-1:]
            other = rows[:, 1] != leader[:, 1]
            rows, leader = rows[other], leader[other]
            yield pd.DataFrame({
                "shingle": rows[:, 0], "a": leader[:, 1], "n_a": leader[:, 2], "at_a": leader[:, 3],
                "b": rows[:, 1], "n_b": rows[:, 2], "at_b": rows[:, 3],
                "fits": _fits(leader[:, 2], leader[:, 3], rows[:, 2], rows[:, 3], percent)})

    return lead


def marked(keys: DataFrame, *key: Column) -> Column:
    """True for every row whose ``key`` is a row of ``keys``, and for few others.

    ``key`` has the types and order of the columns of ``keys``.
    """
    place = F.pmod(F.xxhash64(*keys.columns), F.lit(MARKS))
    words = (keys.select(place.alias("at")).groupBy(F.expr("at div 64").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(at % 64 AS int)))").alias("bits")).toPandas())
    marks = np.zeros(MARKS // 64, np.int64)
    marks[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)

    @F.pandas_udf("boolean")
    def is_marked(at: pd.Series) -> pd.Series:
        at = at.to_numpy(np.int64)
        return pd.Series((marks[at >> 6] >> (at & 63)) & 1 == 1)

    return is_marked(F.pmod(F.xxhash64(*key), F.lit(MARKS)))


def _sketched(pairs: DataFrame, prepared: DataFrame, percent: int) -> DataFrame:
    """``pairs`` less those that their sketches rule out, before any text moves."""
    @F.pandas_udf("boolean")
    def likely(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([may_link(x, y, percent) for x, y in zip(a, b)], dtype=bool)

    sketches = (prepared.filter("sketch IS NOT NULL").join(_names(pairs), "name").select("name", "sketch")
                .dropDuplicates(["name"]))
    both = (pairs.join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b"))
    return both.filter(likely("sketch_a", "sketch_b")).select("a", "b").checkpoint()


def _linked(pairs: DataFrame, texts: DataFrame, prepared: DataFrame, percent: int) -> DataFrame:
    """The (a, b) of ``pairs`` whose whole sets reach the threshold.

    Pairs that may link by their sketches meet one text of each set, which takes less room on the way than
    its shingles. Those texts are picked from the corpus once, for both sides of
    the pairs; the rest of the corpus mostly stays in place. Rows arrive grouped by ``a``, whose set is built once.
    """
    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, held = None, np.empty(0, np.uint64)
        for rows in batches:
            links = []
            for a, text, other in zip(rows["a"], rows["text_a"], shingle_sets(list(rows["text_b"]))):
                if a != name:
                    name, held = a, next(shingle_sets([text]))
                common = len(np.intersect1d(held, other, assume_unique=True))
                links.append(100 * common >= percent * (len(held) + len(other) - common))
            yield rows.loc[links, ["a", "b"]]

    pairs = _sketched(pairs, prepared, percent)
    chosen = (prepared.join(_names(pairs), "name").groupBy("name")
              .agg(F.min(F.struct("id", "copy")).alias("_one"))
              .select("name", F.col("_one.id").alias("_id"), F.col("_one.copy").alias("_copy")).checkpoint())
    likely = marked(chosen.select("_id", "_copy"), F.col("id"), F.col("copy"))
    found = (texts.withColumn("copy", F.xxhash64("text")).filter(likely)
             .join(chosen, F.col("copy").eqNullSafe(F.col("_copy")) & F.col("id").eqNullSafe(F.col("_id")))
             .select("name", "text").checkpoint())
    return (pairs.join(found.select(F.col("name").alias("b"), F.col("text").alias("text_b")), "b")
            .join(found.select(F.col("name").alias("a"), F.col("text").alias("text_a")), "a")
            .mapInPandas(compared, "a long, b long"))


def _names(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("name")).union(pairs.select("b")).distinct()


def _remaining_pairs(lists: DataFrame, classes: DataFrame, answered: DataFrame, percent: int) -> DataFrame:
    """Pairs of one list and different classes that may link and no leader has answered."""
    entries = (lists.select("shingle", F.col("a").alias("name"), F.col("n_a").alias("n"), F.col("at_a").alias("at"))
               .union(lists.select("shingle", "b", "n_b", "at_b")).distinct()
               .join(classes.select(F.col("node").alias("name"), "component"), "name", "left")
               .withColumn("class", F.coalesce("component", "name")).drop("component"))
    mixed = entries.groupBy("shingle").agg(F.min("class").alias("lo"), F.max("class").alias("hi")).filter("lo < hi")
    entries = entries.join(mixed.select("shingle"), "shingle").checkpoint()
    # Classes meet only where their roomiest entry and smallest set would allow a link.
    groups = entries.groupBy("shingle", "class").agg(F.max(F.col("n") - F.col("at")).alias("room"), F.min("n").alias("n"))
    left, right = (groups.toDF("shingle", f"class_{s}", f"room_{s}", f"n_{s}") for s in ("a", "b"))
    across = left.join(right, (left["shingle"] == right["shingle"]) & (F.col("class_a") < F.col("class_b"))
                       & (F.least("room_a", "room_b") * (100 + percent) >= percent * (F.col("n_a") + F.col("n_b")))
                       ).select(left["shingle"], "class_a", "class_b")

    def side(s: str) -> DataFrame:
        return entries.select("shingle", *[F.col(c).alias(f"{c}_{s}") for c in ("class", "name", "n", "at")])

    room = F.least(F.col("n_a") - F.col("at_a"), F.col("n_b") - F.col("at_b"))
    return (across.join(side("a"), ["shingle", "class_a"]).join(side("b"), ["shingle", "class_b"])
            .filter(room * (100 + percent) >= percent * (F.col("n_a") + F.col("n_b")))
            .select(F.least("name_a", "name_b").alias("a"), F.greatest("name_a", "name_b").alias("b")).distinct()
            .join(answered, ["a", "b"], "left_anti"))


def similar_classes(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    percent: int = PERCENT) -> DataFrame:
    """(key, n_shingles, component_id) of every row of ``docs``.

    ``component_id`` is the smallest key that links lead to, the row's own
    included. Null, empty and blank texts have no shingles and link with
    nothing. Rows with a null key take part; a class of only such rows has a
    null id. Repeated rows stay repeated.
    """
    return text_classes(docs, key, text, percent).select(key, "n_shingles", "component_id")


def text_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """The rows of ``similar_classes`` with ``copy``, the hash of the text's bytes, and ``class``.

    ``class`` tells classes apart whose smallest keys are equal or null. It is
    null for texts without shingles.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(key).alias("id"), F.col(text).cast("binary").alias("text"))
    prepared = _prefixes(texts, frequent_shingles(texts), percent).checkpoint()
    lists = (prepared.filter(F.size("prefix") > 0)
             .select("name", F.col("n_shingles").alias("n"), F.posexplode("prefix").alias("at", "shingle"))
             .repartition("shingle")
             .sortWithinPartitions("shingle", "at", F.xxhash64("name", F.pmod("shingle", F.lit(LEADERS))), "name")
             .mapInPandas(_with_leader(percent), "shingle long, a long, n_a long, at_a long, "
                                                 "b long, n_b long, at_b long, fits boolean")
             .checkpoint())
    prepared = prepared.drop("prefix")
    pairs = lists.filter("fits").select("a", "b").distinct().checkpoint()
    links = _linked(pairs, texts, prepared, percent).checkpoint()
    classes = _classes(links)
    rest = _remaining_pairs(lists, classes, pairs, percent).checkpoint()
    if not rest.isEmpty():
        more = _linked(rest, texts, prepared, percent).checkpoint()
        if not more.isEmpty():
            classes = _classes(links.union(more))
    return _labelled(prepared, classes).select(F.col("id").alias(key), "copy", "n_shingles", "class", "component_id")


def _classes(links: DataFrame) -> DataFrame:
    return connected_components(_names(links).withColumnRenamed("name", "node"), links).checkpoint()


def _labelled(prepared: DataFrame, classes: DataFrame) -> DataFrame:
    """Each row with the smallest id of its class; equal sets are of one class without a link."""
    some: Column = F.col("n_shingles") > 0
    named = (prepared.join(classes.select(F.col("node").alias("name"), "component"), "name", "left")
             .withColumn("class", F.when(some, F.coalesce("component", "name"))).drop("component"))
    lowest = named.filter(some).groupBy(F.col("class").alias("_class")).agg(F.min("id").alias("_lowest"))
    return (named.join(lowest, F.col("class") == F.col("_class"), "left")
            .withColumn("component_id", F.when(some, F.col("_lowest")).otherwise(F.col("id"))))
