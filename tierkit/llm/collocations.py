"""Collocations of each language: phrases whose words occur together far more than apart.

Phrases are counted in counting quotient filters. A phrase is packed as the
64-bit ids of its words and permuted so that its first number is spread evenly;
that number's upper bits, the quotient, say where the entry lies, and all other
bits are stored as they are. Nothing is lost, so the packed phrase can be read
back from its place, and counts are exact. Each task keeps sorted filters of the
phrases it saw; filters of the same range of quotients are merged across tasks.

Counting goes by length. A phrase can only be frequent if both phrases that lack
its first or last word are, so each length is counted after the one before it
and leaves out phrases that can't reach the least count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from itertools import count as numbers

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierkit.llm.words import chunks, hash_spans, mix
from tierkit.session import checkpoint_root

# Bytes between words (1) and bytes that also end a piece of text (2).
BREAKS = np.zeros(256, np.uint8)
BREAKS[list(b" \t")] = 1
BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = 2

WORDS_PER_RANGE = 4_000_000
HELD_ENTRIES = 2_000_000
CHUNK_BYTES = 8_000_000
# Bits of the map of frequent phrases: 32 MB at most. Where phrases share a bit,
# some are counted in vain.
MAP_BITS = 1 << 28
_FOLD = np.uint64(0x9E3779B97F4A7C15)


def word_ids(data: bytes, starts: np.ndarray, ends: np.ndarray, salt: int) -> np.ndarray:
    """64-bit ids of the words ``data[starts[i]:ends[i]]``; each ``salt`` gives other ids."""
    turned = data.translate(bytes((b + salt) % 256 for b in range(256))) if salt else data
    return hash_spans(turned, starts, ends)


def read_words(texts: list[bytes], langs: list[str], salt: int) -> tuple[bytes, np.ndarray, ...]:
    """(data, starts, ends, ids, text, piece) of the words of ``texts`` with A to Z lowered.

    Equal words of different languages have different ids. Two words are
    neighbours only if their ``piece`` is the same.
    """
    data = b"\n".join(texts).lower() + b"\n"
    kind = BREAKS[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(np.diff(kind > 0, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    firsts = np.cumsum([0] + [len(t) + 1 for t in texts])
    text = np.searchsorted(firsts, starts, "right") - 1
    lang = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little") for x in langs], np.uint64)
    ids = mix(word_ids(data, starts, ends, salt) ^ lang[text])
    return data, starts, ends, ids, text, np.cumsum(kind == 2)[starts]


def fold(words: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each column of word ids; a single id stays as it is."""
    return reduce(lambda done, word: mix(done * _FOLD + word), words)


def permute(words: np.ndarray) -> np.ndarray:
    """Packed phrases with an evenly spread first number; a second call undoes the first."""
    if len(words) == 1:
        return words
    return np.concatenate(([words[0] ^ mix(fold(words[1:]) + _FOLD)], words[1:]))


class QuotientFilter:
    """Sorted distinct entries, one column of permuted numbers each, and their counts."""

    def __init__(self, entries: np.ndarray, counts: np.ndarray | None = None):
        order = np.argsort(entries[0], kind="stable")
        entries = entries[:, order]
        if len(entries) > 1:
            tied = entries[0, 1:] == entries[0, :-1]
            if (tied & (entries[1:, 1:] != entries[1:, :-1]).any(axis=0)).any():
                again = np.lexsort(entries[::-1])
                order, entries = order[again], entries[:, again]
        new = np.ones(entries.shape[1], bool)
        new[1:] = (entries[:, 1:] != entries[:, :-1]).any(axis=0)
        at = np.flatnonzero(new)
        self.entries = entries[:, at]
        if counts is None:
            self.counts = np.diff(at, append=len(new))
        else:
            self.counts = np.add.reduceat(counts[order], at) if len(at) else counts

    @staticmethod
    def merged(filters: list[QuotientFilter]) -> QuotientFilter:
        return QuotientFilter(np.concatenate([f.entries for f in filters], axis=1),
                              np.concatenate([f.counts for f in filters]))

    def packed(self, range_bits: int) -> Iterator[tuple]:
        """A row for each range of quotients: range, slot bits, entries per slot, remainders, further words, counts."""
        ranges = self.entries[0] >> np.uint64(64 - range_bits)
        cuts = np.flatnonzero(np.diff(ranges, prepend=np.uint64(1 << 63), append=np.uint64(1 << 63)))
        for a, b in zip(cuts, cuts[1:]):
            first = np.ascontiguousarray(self.entries[0, a:b])
            slot_bits = max(1, int(b - a).bit_length() - 1)
            slots = (first << np.uint64(range_bits)) >> np.uint64(64 - slot_bits)
            kept = (64 - range_bits - slot_bits + 7) // 8
            yield (int(ranges[a]), slot_bits, _narrow(np.bincount(slots.astype(np.int64), minlength=1 << slot_bits)),
                   first.view(np.uint8).reshape(-1, 8)[:, :kept].tobytes(), self.entries[1:, a:b].tobytes(),
                   _narrow(self.counts[a:b]))

    @staticmethod
    def unpacked(width: int, range_bits: int, row: tuple) -> QuotientFilter:
        """The filter of phrases of ``width`` words that a row of ``packed`` holds."""
        at, slot_bits, runs, remainders, further, counts = row
        runs = _widened(runs, 1 << slot_bits)
        n = int(runs.sum())
        low = np.zeros((n, 8), np.uint8)
        stored = np.frombuffer(remainders, np.uint8).reshape(n, -1)
        low[:, :stored.shape[1]] = stored
        rest = 64 - range_bits - slot_bits
        slots = np.repeat(np.arange(1 << slot_bits, dtype=np.uint64), runs)
        first = (np.uint64(int(at) << (64 - range_bits)) | slots << np.uint64(rest)
                 | low.view(np.uint64).ravel() & np.uint64((1 << rest) - 1))
        out = QuotientFilter.__new__(QuotientFilter)
        out.entries = np.concatenate(([first], np.frombuffer(further, np.uint64).reshape(width - 1, n)))
        out.counts = _widened(counts, n)
        return out


PACKED = "range long, slot_bits int, runs binary, remainders binary, further binary, counts binary"


def _narrow(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs."""
    return values.astype(np.min_scalar_type(int(values.max()))).tobytes()


def _widened(stored: bytes, n: int) -> np.ndarray:
    return np.frombuffer(stored, f"<u{len(stored) // n}").astype(np.int64)


def _dictionary(texts: DataFrame, salt: int) -> DataFrame:
    """(id, lang, word, n) for every distinct word of every language."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            langs = batch["lang"].tolist()
            for first, chunk in chunks(batch["text"], CHUNK_BYTES):
                data, starts, ends, ids, text, _ = read_words(chunk, langs[first:first + len(chunk)], salt)
                distinct, at, n = np.unique(ids, return_index=True, return_counts=True)
                yield pd.DataFrame({"id": distinct.view(np.int64), "lang": [langs[first + t] for t in text[at]],
                                    "word": [data[a:b] for a, b in zip(starts[at], ends[at])], "n": n})

    return (texts.mapInPandas(counted, "id long, lang string, word binary, n long")
            .groupBy("id", "lang", F.col("word").cast("string").alias("word")).agg(F.sum("n").alias("n")))


def distinct_words(texts: DataFrame, least: int) -> tuple[DataFrame, int]:
    """(id, lang, word, n) for every distinct word, and the salt that keeps frequent ids apart.

    No id with a count of ``least`` or more belongs to two words.
    """
    for salt in numbers():
        words = _dictionary(texts, salt).checkpoint()
        shared = words.groupBy("id").agg(F.count(F.lit(1)).alias("words"), F.sum("n").alias("n"))
        if shared.filter((F.col("words") > 1) & (F.col("n") >= least)).isEmpty():
            return words, salt


def frequent_map(keys: DataFrame) -> Broadcast:
    """A bit map in which the bit of every ``key`` is set, sent to all executors.

    It has 16 bits a key or more, up to ``MAP_BITS``.
    """
    bits = min(MAP_BITS, max(1 << 15, 1 << (16 * keys.count()).bit_length()))
    place = F.col("key").bitwiseAND(F.lit(bits - 1))
    rows = (keys.groupBy(F.floor(place / 32768).cast("long").alias("part"))
            .agg(F.bitmap_construct_agg(place % 32768).alias("bits")).collect())
    marks = np.zeros(bits // 8, np.uint8)
    for part, stored in rows:
        marks[part * 4096:(part + 1) * 4096] = np.frombuffer(stored, np.uint8)
    return keys.sparkSession.sparkContext.broadcast(marks)


def _marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = (keys & np.uint64(len(marks) * 8 - 1)).astype(np.int64)
    return (marks[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def count_phrases(texts: DataFrame, width: int, least: int, salt: int, shorter: Broadcast, range_bits: int) -> DataFrame:
    """(words, key, n) for every phrase of ``width`` words that occurs ``least`` times or more.

    ``shorter`` is the map of the frequent phrases with one word less.
    """
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[QuotientFilter] = []

        def stored() -> pd.DataFrame:
            return pd.DataFrame(QuotientFilter.merged(held).packed(range_bits), columns=PACKED.replace(",", "").split()[::2])

        for batch in batches:
            langs = batch["lang"].tolist()
            for first, chunk in chunks(batch["text"], CHUNK_BYTES):
                _, _, _, ids, _, piece = read_words(chunk, langs[first:first + len(chunk)], salt)
                n = len(ids) - width + 1
                if n < 1:
                    continue
                likely = _marked(shorter.value, fold(np.stack([ids[i:n + i + 1] for i in range(width - 1)]))) \
                    if width > 2 else _marked(shorter.value, ids)
                at = np.flatnonzero((piece[:n] == piece[width - 1:]) & likely[:n] & likely[1:n + 1])
                held.append(QuotientFilter(permute(np.stack([ids[at + i] for i in range(width)]))))
                if sum(len(f.counts) for f in held) > HELD_ENTRIES:
                    held = [QuotientFilter.merged(held)]
                    if len(held[0].counts) > HELD_ENTRIES // 2:
                        yield stored()
                        held = []
        if sum(len(f.counts) for f in held):
            yield stored()

    def merged(rows: pd.DataFrame) -> pd.DataFrame:
        whole = QuotientFilter.merged([QuotientFilter.unpacked(width, range_bits, tuple(r)) for r in rows.itertuples(index=False)])
        often = whole.counts >= least
        words = permute(whole.entries[:, often])
        return pd.DataFrame({"words": pd.Series(list(words.T.view(np.int64)), dtype=object), "key": fold(words).view(np.int64),
                             "n": whole.counts[often]})

    return (texts.mapInPandas(counted, PACKED).groupBy("range")
            .applyInPandas(merged, "words array<long>, key long, n long"))


def _exact(count: Column) -> Column:
    return count.cast("decimal(20,0)")


def _weakest_cut(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` with the counts l and r of the two parts, and the score, where they hold together least."""
    size = F.size("words")
    parts = (phrases.select("words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
             .withColumn("left", F.slice("words", F.lit(1), F.col("k")))
             .withColumn("right", F.slice("words", F.col("k") + 1, size - F.col("k"))))
    for side, name in (("left", "l"), ("right", "r")):
        parts = parts.join(counts.select(F.col("words").alias(side), F.col("n").alias(name)), side)
    score = F.expr("cast(a AS decimal(20,0)) * 2000000 div (cast(l AS decimal(20,0)) + cast(r AS decimal(20,0)))")
    return (parts.groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("words", "a", "cut.l", "cut.r", "cut.score"))


def _without_fragments(phrases: DataFrame, percent: int) -> DataFrame:
    """``phrases`` less those of which a longer phrase makes up ``percent`` of the occurrences or more."""
    size = F.size("words")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda at: F.slice("words", at, n))))
    longer = (phrases.filter(size > 2).select(F.explode(inner).alias("words"), F.col("a").alias("of"))
              .groupBy("words").agg(F.max("of").alias("of")))
    return (phrases.join(longer, "words", "left")
            .filter(F.col("of").isNull() | (_exact(F.col("of")) * 100 < _exact(F.col("a")) * percent)).drop("of"))


def mine_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, longest: int = 4,
                 top: int = 2000, fragment_percent: int = 80) -> DataFrame:
    """The ``top`` collocations of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts where it is cut at its
    weakest, and ``n`` all words of the language. The score is 1,000,000 if the
    parts never occur apart. Words end at spaces and tabs; phrases don't cross
    line ends or any of ``.,;:!?``. A null language counts as ``und``. Null and empty texts
    have no words; repeated rows count as often as they occur.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).cast("binary").alias("text"))
    words, salt = distinct_words(texts, least)
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    n_words = words.agg(F.sum("n")).head()[0] or 0
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    range_bits = max(partitions, n_words // WORDS_PER_RANGE, 2).bit_length()

    frequent = words.filter(F.col("n") >= least)
    levels = [frequent.select(F.array("id").alias("words"), F.col("id").alias("key"), "n")]
    for width in range(2, longest + 1):
        levels.append(count_phrases(texts, width, least, salt, frequent_map(levels[-1]), range_bits).checkpoint())
    counts = reduce(DataFrame.union, levels).select("words", "n")
    phrases = reduce(DataFrame.union, levels[1:]).select("words", F.col("n").alias("a"))

    scored = (_without_fragments(_weakest_cut(phrases, counts), fragment_percent)
              .withColumn("id", F.col("words")[0]).join(frequent.select("id", "lang"), "id").drop("id"))
    order = [F.desc("score"), F.desc("a")]
    # Ties stay in until the words are spelt out, since the phrase itself decides among them.
    best = scored.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("place") <= top)
    spelt = (best.select("words", "lang", "a", "l", "r", "score", F.posexplode("words").alias("at", "id"))
             .join(frequent.select("id", "word"), "id").groupBy("words", "lang", "a", "l", "r", "score")
             .agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelt"))
             .withColumn("phrase", F.array_join("spelt.word", " ")))
    return (spelt.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase")))
            .filter(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))
