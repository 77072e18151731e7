"""A hidden Markov language model over whole corpora.

Latent states emit the most frequent words one by one and all other words as a
group, inside which a word keeps its smoothed share of the corpus. Baum-Welch
trains the states: tasks run the forward and backward recursions over their
texts and add up expected counts, Spark sums them by symbol, and only the sums
reach the driver. Scoring runs the scaled forward recursion over every token,
so a text's log probability is exact under the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierkit.llm.words import chunks, split_words
from tierkit.session import checkpoint_root

STATES = 8
# Words with emissions of their own, and words whose counts every task holds
# (3 MB). Counts of rarer words are joined.
SYMBOLS = 32_768
COMMON_WORDS = 200_000
# First rounds on a bounded sample find the states: about so many texts, taken by
# a hash. Rounds over all texts then fit them until a round gains less than so much
# log likelihood a token.
SAMPLE_TEXTS = 4_000
SAMPLE_ROUNDS = 8
LEAST_GAIN = 0.005
_END = np.uint64(0xE0D0E0D0E0D0E0D1)
_BLOCK_BYTES = 4_000_000


def token_hashes(texts: list[bytes | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, hashes, bounds) for blocks of texts; every text closes with an end token."""
    for first, chunk in chunks(texts, _BLOCK_BYTES):
        words = split_words([t.lower() for t in chunk])
        ends = words.bounds[1:]
        yield first, np.insert(words.hashes, ends, _END), words.bounds + np.arange(len(words.bounds))


def _find(sorted_hashes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places of ``hashes`` in a sorted array; -1 where absent."""
    if not len(sorted_hashes):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(sorted_hashes, hashes), len(sorted_hashes) - 1)
    return np.where(sorted_hashes[at] == hashes, at, -1)


@dataclass
class Chain:
    """Start, transition and emission probabilities; the last symbol stands for all other words."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray  # symbols x states

    def forward(self, symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, list, np.ndarray, np.ndarray]:
        """Scaled forward recursion over many texts in step, longest first.

        Returns the natural log likelihood of each text, the steps as (row of
        the first text, token places), and the scaled forward values and scales.
        """
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        begins, left = bounds[:-1][order], lengths[order]
        active = np.searchsorted(-left, -np.arange(1, (left[0] if len(left) else 0) + 1), side="right")
        values = np.empty((len(symbols), self.moves.shape[0]), np.float32)
        scales = np.empty(len(symbols), np.float32)
        steps, row, before = [], 0, None
        for t, n in enumerate(active):
            places = begins[:n] + t
            now = self.start if before is None else before[:n] @ self.moves
            now = now * self.emits[symbols[places]]
            scale = now.sum(axis=1)
            now /= scale[:, None]
            values[row:row + n], scales[row:row + n] = now, scale
            steps.append((row, places))
            row, before = row + n, now
        logs = np.empty(len(symbols))
        places = np.concatenate([p for _, p in steps]) if steps else np.empty(0, np.int64)
        logs[places] = np.log(scales)
        total = np.concatenate(([0.0], np.cumsum(logs)))
        return total[bounds[1:]] - total[bounds[:-1]], steps, values, scales

    def expected(self, symbols: np.ndarray, bounds: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
        """The texts' log likelihood and their expected starts, transitions and emissions."""
        logs, steps, values, scales = self.forward(symbols, bounds)
        moves = np.zeros(self.moves.shape)
        after = None
        for row, places in reversed(steps):
            n = len(places)
            back = np.ones((n, self.moves.shape[0]), np.float32)
            if after is not None:
                m = len(after)
                back[:m] = after @ self.moves.T
                moves += values[row:row + m].T @ after
            after = back * self.emits[symbols[places]] / scales[row:row + n, None]
            values[row:row + n] *= back
        ordered = symbols[np.concatenate([p for _, p in steps])]
        emits = np.stack([np.bincount(ordered, values[:, k], len(self.emits)) for k in range(values.shape[1])], 1)
        return float(logs.sum()), values[:len(steps[0][1])].sum(axis=0), moves * self.moves, emits


@dataclass
class LanguageModel:
    """Word counts of the training texts and the chain over their symbols."""

    tokens: int
    words: int
    common: np.ndarray  # sorted hashes
    common_counts: np.ndarray
    symbols: np.ndarray  # sorted hashes
    symbol_counts: np.ndarray
    chain: Chain | None = None

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 0.5) / (self.tokens + 0.5 * (self.words + 1))

    def symbol_shares(self) -> np.ndarray:
        shares = self.unigram(self.symbol_counts)
        return np.append(shares, max(1 - shares.sum(), 1e-12))

    def as_symbols(self, hashes: np.ndarray) -> np.ndarray:
        at = _find(self.symbols, hashes)
        return np.where(at < 0, len(self.symbols), at)


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n): how often each word hash occurs in ``texts`` (text), end tokens included."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for _, hashes, _ in token_hashes(list(b["text"])):
                words, n = np.unique(hashes, return_counts=True)
                yield pd.DataFrame({"word": words.view(np.int64), "n": n})

    return texts.mapInPandas(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, limit: int) -> pd.DataFrame:
    """About ``limit`` of the words with the highest ``n``, most frequent first.

    The least count that still fits comes from the number of words of each
    count, and of the words with that count a share is taken by their hashes. So
    what reaches the driver follows ``limit``, not the number of tasks.
    """
    above = F.sum("words").over(Window.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1))
    # One row for each count: a corpus of N words has at most about sqrt(2 N).
    last = (counts.groupBy("n").agg(F.count("word").alias("words")).withColumn("above", F.coalesce(above, F.lit(0)))
            .filter(F.col("above") < limit).orderBy("n").head())
    if last is None:
        return pd.DataFrame({"word": np.empty(0, np.int64), "n": np.empty(0, np.int64)})
    share = F.pmod(F.xxhash64("word"), F.lit(last.words)) < limit - last.above
    top = counts.filter((F.col("n") > last.n) | ((F.col("n") == last.n) & share)).toPandas()
    return top.sort_values(["n", "word"], ascending=[False, True])


def _round(texts: DataFrame, model: LanguageModel) -> tuple[Chain, float]:
    """One Baum-Welch round over ``texts`` and the log likelihood before it; each task sends its sums once."""
    chain, last = model.chain, len(model.symbols)
    states = len(chain.start)

    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        emits, moves, starts = np.zeros(chain.emits.shape), np.zeros(chain.moves.shape), np.zeros(states)
        likelihood = np.zeros(states)
        for b in batches:
            for _, hashes, bounds in token_hashes(list(b["text"])):
                logs, s, m, e = chain.expected(model.as_symbols(hashes), bounds)
                likelihood[0] += logs
                starts, moves, emits = starts + s, moves + m, emits + e
        seen = np.flatnonzero(emits.sum(axis=1))
        rows = np.vstack([emits[seen], moves, starts, likelihood])
        # Symbols from 0; transitions, starts and the likelihood follow as rows of their own.
        names = np.concatenate((seen, last + 1 + np.arange(states + 2)))
        yield pd.DataFrame({"row": names} | {f"s{k}": rows[:, k] for k in range(states)})

    sums = (texts.mapInPandas(expect, "row long, " + ", ".join(f"s{k} double" for k in range(states)))
            .groupBy("row").agg(*[F.sum(f"s{k}").alias(f"s{k}") for k in range(states)]).toPandas())
    total = np.zeros((last + 3 + states, states))
    total[sums["row"].to_numpy(np.int64)] = sums.drop(columns="row").to_numpy(float)
    # A few tokens' worth of the corpus shares keeps every emission possible.
    emits = total[:last + 1] + 5 * model.symbol_shares()[:, None]
    moves, start = total[last + 1:last + 1 + states] + 0.1, total[-2] + 0.1
    return Chain((start / start.sum()).astype(np.float32),
                 (moves / moves.sum(axis=1, keepdims=True)).astype(np.float32),
                 (emits / emits.sum(axis=0)).astype(np.float32)), float(total[-1, 0])


def fit_language_model(texts: DataFrame, counts: DataFrame, states: int = STATES) -> LanguageModel:
    """A model of ``texts`` (text as bytes) with their word ``counts``."""
    sums = counts.agg(F.sum("n"), F.count("n")).head()
    top = most_frequent(counts, COMMON_WORDS)
    hashes, n = top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    whole, head = np.argsort(hashes), np.argsort(hashes[:SYMBOLS])
    model = LanguageModel(sums[0] or 0, sums[1], hashes[whole], n[whole], hashes[:SYMBOLS][head], n[:SYMBOLS][head])
    rng = np.random.default_rng(7)
    shares = model.symbol_shares()
    emits = shares[:, None] * rng.uniform(0.5, 1.5, (len(shares), states))
    moves = np.full((states, states), 0.1 / max(states - 1, 1)) + np.eye(states) * 0.9
    model.chain = Chain(np.full(states, 1 / states, np.float32), (moves / moves.sum(1, keepdims=True)).astype(np.float32),
                        (emits / emits.sum(axis=0)).astype(np.float32))
    if sums[1]:
        # Every text has one end token, so its count is the number of texts.
        n_texts = max(int(n[hashes == _END].sum()), 1)
        share = F.lit(min(1.0, SAMPLE_TEXTS / n_texts) * 1_000_000)
        sample = texts.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share).checkpoint()
        for _ in range(SAMPLE_ROUNDS):
            model.chain, _ = _round(sample, model)
        before, now = -np.inf, -np.finfo(float).max
        while now - before >= LEAST_GAIN * model.tokens:
            before = now
            model.chain, now = _round(texts, model)
    return model


def score_texts(docs: DataFrame, train: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of every text: ``key``, trained, n_tokens, n_known, train_tokens, base_score, score.

    Learns from the rows for which the SQL condition ``train`` holds.
    ``base_score`` takes each token by its smoothed share of the training
    tokens; ``score`` is the hidden Markov model's. Words unseen in training
    count as one unknown word. A null or empty text is a single end token.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(key).alias("id"), F.expr(train).alias("trained"), F.col(text).cast("binary").alias("text"))
    training = texts.filter("trained").select("text")
    counts = count_words(training).checkpoint()
    model = fit_language_model(training, counts)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        common = np.log10(model.unigram(model.common_counts))
        shares = np.log10(model.symbol_shares())
        for b in batches:
            parts = []
            for _, hashes, bounds in token_hashes(list(b["text"])):
                symbols = model.as_symbols(hashes)
                logs = model.chain.forward(symbols, bounds)[0] / np.log(10)
                at = _find(model.common, hashes)
                base = np.where(at < 0, 0.0, common[at] if len(common) else 0.0)
                # Inside the group of other words, a word has its share of the group.
                grouped = symbols == len(model.symbols)
                inside = np.where(grouped, base - shares[-1], 0.0)
                rare = at < 0
                sums = [np.add.reduceat(x, bounds[:-1]) for x in (base, inside, ~rare)]
                parts.append(pd.DataFrame({
                    "n_tokens": np.diff(bounds), "n_common": sums[2], "base": sums[0], "chain": logs + sums[1],
                    "rare": [hashes[lo:hi][rare[lo:hi]].view(np.int64) for lo, hi in zip(bounds, bounds[1:])]}))
            if parts:
                yield pd.concat([b[["id", "trained"]].reset_index(drop=True), pd.concat(parts, ignore_index=True)], axis=1)

    kind = texts.schema["id"].dataType.simpleString()
    scored = (texts.mapInPandas(score, f"id {kind}, trained boolean, n_tokens long, n_common long, base double, "
                                       "chain double, rare array<long>")
              .withColumn("_row", F.monotonically_increasing_id()).checkpoint())
    below = float(model.tokens + 0.5 * (model.words + 1))
    rare = (scored.select("_row", F.explode("rare").alias("word"))
            .join(counts, "word", "left")
            .groupBy("_row").agg(F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(below))).alias("_rare"),
                                 F.count("n").alias("_known")))
    extra = F.coalesce("_rare", F.lit(0.0))
    return (scored.drop("rare").join(rare, "_row", "left")
            .select(F.col("id").alias(key), "trained", "n_tokens",
                    (F.col("n_common") + F.coalesce("_known", F.lit(0))).alias("n_known"),
                    F.lit(model.tokens).cast("long").alias("train_tokens"),
                    (F.col("base") + extra).alias("base_score"), (F.col("chain") + extra).alias("score")))
