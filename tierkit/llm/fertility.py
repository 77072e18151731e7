"""Text quality rules from how a public tokeniser splits a text.

Clean prose of a language takes a steady number of characters per token, few
tokens that are mere pieces of a character, and a steady spread of tokens.
Noise, wrong encodings and loops leave these bands, which are measured over
the whole corpus for each language and text length. Copies and near copies
count once there, so a text that was copied often sets no band.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierkit.llm.words import Words, chunks, hash_spans, split_words, windows
from tierkit.session import checkpoint_root

PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
SYMBOLS = b"#*$%&|<>"
MEASURES = ("chars_per_token", "fallback_share", "token_entropy")
SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "n_tokens long, chars_per_token double, fallback_share double, token_entropy double")
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# A band reaches this many typical deviations either side of its group's median.
BAND_WIDTH = 6.0
# Least half-width of a band, so that an even group does not reject its edges.
MIN_HALF_WIDTH = {"chars_per_token": 0.35, "fallback_share": 0.05, "token_entropy": 0.05}
# Smaller groups say too little; the band of a wider group holds for their texts.
MIN_GROUP = 30
KIN_WORDS = 5

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS)] = True
# A worker keeps the tokens of up to twice as many words.
_CACHE_WORDS = 50_000
# Texts measured at once: the arrays beside them take some 50 times this.
_CHUNK_BYTES = 500_000


class WordTokens:
    """Tokens of single words, each taken with the space before it, as the bytes of 32-bit numbers.

    Words that keep coming are encoded once: a full cache makes way for a fresh
    one, which takes over the words still in use.
    """

    def __init__(self, path: str):
        with open(path, "rb") as f:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.fallback = np.zeros(max(ranks.values()) + 1, bool)
        for piece, rank in ranks.items():
            try:
                piece.decode()
            except UnicodeDecodeError:
                self.fallback[rank] = True
        self.known: dict[bytes, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}

    def __call__(self, word: bytes) -> bytes:
        tokens = self.known.get(word)
        if tokens is None:
            if len(self.known) >= _CACHE_WORDS:
                self.known, self.earlier = {}, self.known
            tokens = self.earlier.get(word)
            if tokens is None:
                text = " " + word.decode("utf-8", "replace")
                tokens = np.array(self.encoding.encode_ordinary(text), np.int32).tobytes()
            self.known[word] = tokens
        return tokens


def _tokens(words: Words, vocabulary: WordTokens) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of a chunk, and where each text's tokens begin."""
    if not len(words.hashes):
        return np.empty(0, np.int32), np.zeros(len(words.bounds), np.int64)
    _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    pieces = [vocabulary(words.word(i)) for i in first]
    sizes = np.array([len(p) for p in pieces]) // 4
    begins = np.concatenate(([0], np.cumsum(sizes)))[:-1]
    each = sizes[which]
    ends = np.concatenate(([0], np.cumsum(each)))
    at = np.arange(ends[-1]) - np.repeat(ends[:-1] - begins[which], each)
    return np.frombuffer(b"".join(pieces), np.int32)[at], ends[words.bounds]


def _repeated_words(words: Words) -> np.ndarray:
    """Words of each text inside a three-word window that occurs again in the text."""
    hashes, at = windows(words.hashes, words.bounds, 3)
    text = words.text_of_word()
    covered = np.zeros(len(words.hashes) + 1, bool)
    if len(at):
        order = np.lexsort((hashes, text[at]))
        same = (hashes[order][1:] == hashes[order][:-1]) & (text[at][order][1:] == text[at][order][:-1])
        twice = np.zeros(len(at), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        for j in range(3):
            covered[at[twice] + j] = True
    return np.diff(np.concatenate(([0], np.cumsum(covered)))[words.bounds])


def _kin(words: Words) -> np.ndarray:
    """A number per text that copies share, and most near copies: the least hash of its five-word windows."""
    hashes, at = windows(words.hashes, words.bounds, KIN_WORDS)
    least = np.full(len(words.bounds) - 1, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(least, words.text_of_word()[at], hashes)
    sizes = np.diff(words.bounds)
    short = np.flatnonzero((sizes > 0) & (sizes < KIN_WORDS))
    least[short] = hash_spans(words.data, words.starts[words.bounds[short]], words.ends[words.bounds[short + 1] - 1])
    return least.view(np.int64)


def _repeated_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x.split()]
    return len(lines) - len(set(lines))


def _entropy(tokens: np.ndarray) -> float:
    """Entropy of the tokens of a text as a share of the most it could be; 1 below two tokens."""
    if len(tokens) < 2:
        return 1.0
    counts = np.diff(np.flatnonzero(np.concatenate(([True], np.diff(np.sort(tokens)) != 0, [True]))))
    share = counts / len(tokens)
    return float(-(share * np.log(share)).sum() / np.log(len(tokens)))


def measure_texts(texts: list[bytes | None], vocabulary: WordTokens) -> pd.DataFrame:
    """One row of ``SCHEMA`` and ``kin`` per text; null counts as empty."""
    parts = []
    for _, chunk in chunks(texts, _CHUNK_BYTES):
        words = split_words(chunk)
        buf = np.frombuffer(words.data, np.uint8)
        # Code points are the bytes that do not continue one; blanks are single bytes outside words.
        points = np.concatenate(([0], np.cumsum((buf & 0xC0) != 0x80)))
        per_word = np.concatenate(([0], np.cumsum(points[words.ends] - points[words.starts])))
        symbols = np.concatenate(([0], np.cumsum(_SYMBOL[buf])))
        edges = np.concatenate(([0], np.cumsum([len(t) + 1 for t in chunk])))
        tokens, begins = _tokens(words, vocabulary)
        fallback = np.concatenate(([0], np.cumsum(vocabulary.fallback[tokens])))
        n_tokens, word_chars = np.diff(begins), np.diff(per_word[words.bounds])
        some = np.maximum(n_tokens, 1)
        parts.append(pd.DataFrame({
            "n_words": np.diff(words.bounds), "word_chars": word_chars, "n_symbols": np.diff(symbols[edges]),
            "n_dup_lines": [_repeated_lines(t) for t in chunk], "n_repeat_words": _repeated_words(words),
            "n_tokens": n_tokens, "chars_per_token": word_chars / some,
            "fallback_share": np.diff(fallback[begins]) / some,
            "token_entropy": [_entropy(tokens[a:b]) for a, b in zip(begins, begins[1:])],
            "kin": _kin(words)}))
    return pd.concat(parts, ignore_index=True)


def measures(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """A struct of ``SCHEMA`` and ``kin`` for a text column; ``vocabulary`` is a rank file on the driver, sent to all tasks."""
    spark.sparkContext.addFile(vocabulary)
    name = vocabulary.rsplit("/", 1)[-1]

    @F.pandas_udf(f"{SCHEMA}, kin long")
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokens = WordTokens(SparkFiles.get(name))
        for texts in batches:
            yield measure_texts(list(texts), tokens)

    return measured(text.cast("binary"))


def length_class(n_tokens: Column) -> Column:
    return F.floor(F.log2(F.greatest(n_tokens, F.lit(1)))).cast("int")


def fertility_bands(measured: DataFrame, lang: str = "lang") -> DataFrame:
    """(_lang, _class, _band): the band of each language and length class of ``measured``.

    A band has the middle and reach of each measure, taken over one text of each
    group of copies. Classes of under ``MIN_GROUP`` such texts have the band of
    their language, or else of all texts, with ``n_tokens``, the usual length
    there. The band is null if all texts together are too few.
    """
    kin = (measured.groupBy(F.col(lang).alias("_lang"), length_class(F.col("n_tokens")).alias("_class"), "kin")
           .agg(F.min(F.struct(*MEASURES, "n_tokens")).alias("_one")).select("_lang", "_class", "_one.*"))
    quartiles = kin.rollup("_lang", "_class").agg(
        F.grouping_id().alias("_level"), F.count(F.lit(1)).alias("_texts"),
        F.percentile_approx("n_tokens", 0.5, 1000).alias("_length"),
        *[F.percentile_approx(m, [0.25, 0.5, 0.75], 1000).alias(m) for m in MEASURES])
    # Half the distance between the quartiles is the typical deviation.
    band = F.struct(F.when(F.col("_level") > 0, F.col("_length")).alias("n_tokens"), *[
        F.struct(F.col(m)[1].alias("middle"), F.greatest(
            (F.col(m)[2] - F.col(m)[0]) / 2 * BAND_WIDTH, F.lit(MIN_HALF_WIDTH[m])).alias("reach")).alias(m)
        for m in MEASURES])
    levels = quartiles.select("_lang", "_class", "_level", F.when(F.col("_texts") >= MIN_GROUP, band).alias("_band")).checkpoint()
    classes = levels.filter("_level = 0")
    languages = levels.filter("_level = 1").select(F.col("_lang").alias("_whole"), F.col("_band").alias("_wide"))
    everything = levels.filter("_level = 3").select(F.col("_band").alias("_widest"))
    return (classes.join(languages, F.col("_lang").eqNullSafe(F.col("_whole")), "left")
            .join(F.broadcast(everything), F.lit(True), "left")
            .select("_lang", "_class", F.coalesce("_band", "_wide", "_widest").alias("_band")))


def _inside(band: Column) -> Column:
    """Whether all measures of a text lie in its band; true without one.

    The share of entropy falls with a text's length, at most as fast as the
    logarithm of the length grows. Against a band of texts of other lengths, a
    text is therefore outside only if it would be at either end of that range.
    """
    def log(n: Column) -> Column:
        return F.log(F.greatest(n, F.lit(2)))

    inside = F.lit(True)
    for m in MEASURES:
        low = high = F.col(m)
        if m == "token_entropy":
            scaled = F.col(m) * F.coalesce(log(F.col("n_tokens")) / log(band["n_tokens"]), F.lit(1.0))
            low, high = F.least(low, scaled), F.greatest(high, scaled)
        inside &= (high >= band[m]["middle"] - band[m]["reach"]) & (low <= band[m]["middle"] + band[m]["reach"])
    return band.isNull() | inside


def apply_quality_rules(docs: DataFrame, vocabulary: str, text: str = "text", lang: str = "lang",
                        keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns with the measures of each text, ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than ``MIN_WORDS`` words or when
    repeated three-word windows cover over half of its words. It is also
    rejected when a token measure leaves the band of its language and length.
    A null language is a group of its own. Small groups take the band of a wider
    one; only a table of under ``MIN_GROUP`` different texts has none.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    measured = (docs.select(*[F.col(c).alias(f"_keep{i}") for i, c in enumerate(keep)], F.col(lang).alias("_of"),
                            measures(spark, F.col(text), vocabulary).alias("_m"))
                .select("*", "_m.*").drop("_m").checkpoint())
    bands = fertility_bands(measured, "_of")
    judged = measured.join(bands, F.col("_of").eqNullSafe(F.col("_lang"))
                           & (length_class(F.col("n_tokens")) == F.col("_class")), "left")
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    return judged.select(*[F.col(f"_keep{i}").alias(c) for i, c in enumerate(keep)],
                         *[f.split()[0] for f in SCHEMA.split(", ")], failed.alias("base_failed"),
                         (~failed & _inside(F.col("_band"))).alias("kept"))
