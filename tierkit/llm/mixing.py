"""Mixing documents to target token weights of domains that they belong to in part.

A classifier trained on labelled documents gives each document a share of every
domain. Projected-gradient least squares then finds a rate for each document,
never below zero and as near to one as the targets allow, such that the
expected tokens of each domain meet its target. One pass over narrow rows sums
each step; a document's rate follows from the steps alone, so no state moves.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierkit.llm.learning import fit_softmax, labelled_sample, softmax
from tierkit.llm.words import chunks, split_words
from tierkit.session import checkpoint_root

BUCKETS = 512
SAMPLE_ROWS = 8_000
MAX_STEPS = 40
TOLERANCE = 1e-4
# ASCII characters other than letters, digits and white space.
SIGNS = string.punctuation.encode()


def text_features(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Features of each text and its number of words.

    A constant, the number of each ASCII sign a word, the share of distinct words,
    and the root shares of words falling into hash buckets.
    """
    rows, sizes = [], []
    for _, chunk in chunks(texts):
        words = split_words([t.lower() for t in chunk])
        n, of = np.diff(words.bounds), words.text_of_word()
        cells = of * BUCKETS + (words.hashes >> np.uint64(40)).astype(np.int64) % BUCKETS
        shares = np.bincount(cells, minlength=len(chunk) * BUCKETS).reshape(len(chunk), BUCKETS) / np.maximum(n, 1)[:, None]
        distinct = [len(np.unique(words.hashes[a:b])) / max(b - a, 1) for a, b in zip(words.bounds, words.bounds[1:])]
        signs = np.array([[t.count(c) for c in SIGNS] for t in chunk]).reshape(len(chunk), -1) / np.maximum(n, 1)[:, None]
        rows.append(np.column_stack([np.ones(len(chunk)), np.minimum(signs, 3), distinct, np.sqrt(shares)]))
        sizes.append(n)
    return np.vstack(rows), np.concatenate(sizes)


def fit_domains(docs: DataFrame, labels: DataFrame, label: str, classes: int, key: str = "doc_id",
                text: str = "text", max_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Weights of a domain classifier from up to ``max_rows`` labelled texts; labels run from 0."""
    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                x, _ = text_features(list(b["text"]))
                yield pd.DataFrame({"label": b["label"], "x": [r.astype("<f4").tobytes() for r in x]})

    rows = labelled_sample(docs, labels, label, max_rows, key, text) \
        .mapInPandas(described, "label int, x binary").toPandas()
    if rows.empty:
        return np.zeros((BUCKETS + 2 + len(SIGNS), classes))
    x = np.vstack([np.frombuffer(r, "<f4") for r in rows["x"]]).astype(float)
    return fit_softmax(x, rows["label"].to_numpy(int), classes)


def domain_shares(text: Column, weights: np.ndarray) -> Column:
    """Struct (n_tokens, shares) of a text column; null counts as empty."""
    @F.pandas_udf("n_tokens long, shares array<double>")
    def shared(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            if not len(texts):
                yield pd.DataFrame({"n_tokens": [], "shares": []})
                continue
            # Features take more room than their texts, so only those of a chunk are held.
            sizes, shares = [], []
            for _, chunk in chunks(list(texts)):
                x, n = text_features(chunk)
                sizes.append(n)
                shares.extend(softmax(x @ weights))
            yield pd.DataFrame({"n_tokens": np.concatenate(sizes), "shares": shares})

    return shared(text.cast("binary"))


def rate_after(steps: list[np.ndarray], shares: Column) -> Column:
    """A document's rate after ``steps``: each moves it along its shares and stops at zero."""
    rate = F.lit(1.0)
    for step in steps:
        along = sum((shares[i] * F.lit(float(v)) for i, v in enumerate(step)), F.lit(0.0))
        rate = F.greatest(F.lit(0.0), rate - along)
    return rate


def fit_rates(shared: DataFrame, targets: Mapping[int, float]) -> list[np.ndarray]:
    """Steps after which the rates of rows (n_tokens, shares) bring the domains to ``targets``.

    Targets are weights of the whole number of tokens. The residual is measured
    in the metric of the domains' overlap, in which a full step is safe. A
    domain without tokens cannot meet a target and is left as near as it gets.
    """
    k = len(targets)
    weights = np.array([max(float(targets[i]), 0.0) for i in range(k)])
    n, p = F.col("n_tokens"), F.col("shares")
    first = shared.agg(*[F.sum(n * p[i] * p[j]).alias(f"m{i}_{j}") for i in range(k) for j in range(k)],
                       F.sum(n).alias("n")).head()
    total = first["n"] or 0
    if not total or not weights.sum():
        return []
    goal = weights / weights.sum()
    overlap = np.array([[first[f"m{i}_{j}"] for j in range(k)] for i in range(k)]) / total
    # The small ridge keeps domains that no text tells apart from throwing the rates about.
    inverse = np.linalg.inv(overlap + 1e-4 * np.eye(k))
    steps: list[np.ndarray] = []
    for _ in range(MAX_STEPS):
        rate = rate_after(steps, p)
        got = shared.select(n, p, rate.alias("_rate")).agg(
            *[F.sum(F.col("_rate") * n * p[i]) for i in range(k)]).head()
        miss = np.array(got, float) / total - goal
        if np.abs(miss).max() < TOLERANCE:
            break
        steps.append(inverse @ miss)
    return steps


def mixing_rates(docs: DataFrame, weights: np.ndarray, targets: Mapping[int, float], text: str = "text",
                 keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns of every row with n_tokens, shares and rate."""
    checkpoint_root(docs.sparkSession)
    shared = (docs.select(*[F.col(c).alias(f"_keep{i}") for i, c in enumerate(keep)],
                          domain_shares(F.col(text), weights).alias("_m"))
              .select("*", "_m.*").drop("_m").checkpoint())
    return shared.withColumn("rate", rate_after(fit_rates(shared, targets), F.col("shares"))).select(
        *[F.col(f"_keep{i}").alias(c) for i, c in enumerate(keep)], "n_tokens", "shares", "rate")


def mix(docs: DataFrame, weights: np.ndarray, targets: Mapping[int, float], key: str = "doc_id",
        text: str = "text") -> DataFrame:
    """``docs`` with each row repeated by its rate; a hash of the key rounds the fraction up or down.

    The texts are read twice and never moved: once to fit the rates, once to
    apply them.
    """
    checkpoint_root(docs.sparkSession)
    shared = docs.select(domain_shares(F.col(text), weights).alias("_m")).select("_m.*").checkpoint()
    steps = fit_rates(shared, targets)
    unit = F.pmod(F.xxhash64(key, F.lit("copies")), F.lit(1_000_003)) / F.lit(1_000_003.0)
    times = F.floor(rate_after(steps, F.col("_mix.shares")) + unit).cast("int")
    return (docs.withColumn("_mix", domain_shares(F.col(text), weights))
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), times))).select(*docs.columns))
