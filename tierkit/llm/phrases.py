"""Fingerprints of the dictionary phrases that a text compresses into.

A Lempel-Ziv parse cuts a text into phrases, each the shortest run of bytes not
met before. Texts that would help compress each other share phrases, so the
overlap of their phrase sets follows their compression distance. The phrases
are hashed and the smallest hash in each of ``BINS`` ranges makes the
fingerprint, from which the overlap of two sets is estimated.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierkit.llm.words import hash_spans

BINS = 128
_EMPTY = 0xFFFF
_EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(57)


def parse_phrases(data: bytes, start: int, known: set[bytes], ends: list[int]) -> int:
    """Parses ``data`` from ``start``, adding new phrases to ``known`` and their ends to ``ends``.

    Returns where the last phrase begins, which ends with the data before it is new.
    """
    size, end = len(data), start + 1
    add, note = known.add, ends.append
    while end <= size:
        phrase = data[start:end]
        if phrase in known:
            end += 1
        else:
            add(phrase)
            note(end)
            start, end = end, end + 1
    return start


def _signature(data: bytes, ends: list[int]) -> np.ndarray:
    """The smallest hash of each range, shortened to 16 bits; ``_EMPTY`` where a range has none."""
    cuts = np.array([0, *ends], np.int64)
    hashes = np.sort(hash_spans(data, cuts[:-1], cuts[1:]))
    at = np.searchsorted(hashes, _EDGES)
    held = np.concatenate((at[1:], [len(hashes)])) > at
    out = np.full(BINS, _EMPTY, np.uint16)
    out[held] = np.minimum((hashes[at[held]] >> np.uint64(20)) & np.uint64(0xFFFF), _EMPTY - 1)
    return out


def signature(text: str) -> np.ndarray:
    data, ends = text.encode("utf-8", "replace"), []
    parse_phrases(data, 0, set(), ends)
    return _signature(data, ends)


def as_text(sig: np.ndarray) -> str:
    return sig.astype(">u2").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The estimated share of phrases that two texts have in common; 1 for two empty texts."""
    held = (a != _EMPTY) | (b != _EMPTY)
    return float((a == b)[held].mean()) if held.any() else 1.0


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text column, as hexadecimal text; null counts as empty."""
    @F.pandas_udf("string")
    def printed(texts: pd.Series) -> pd.Series:
        return pd.Series([as_text(signature(t or "")) for t in texts], dtype=object)

    return printed(text)


def with_neighbour(docs: DataFrame, key: str, columns: list[str], cells: int) -> DataFrame:
    """Rows cut into ``cells`` ranges of an integer key, each followed by the first row of the next range.

    Adds ``_cell``, ``_guest`` (1 for that borrowed row) and ``_key`` (a null
    key comes first). Rows of a range stand together in one task, in order, so
    a task that reads on meets every row's follower; after the last key comes
    the first. Rows move between tasks once.
    """
    keyed = docs.select(*columns, F.coalesce(F.col(key).cast("long"), F.lit(-2 ** 63)).alias("_key"))
    shares = [i / cells for i in range(1, cells)]
    bounds = sorted(set(keyed.agg(F.percentile_approx("_key", shares, 10_000)).head()[0] or []))
    edges = F.array(*[F.lit(b).cast("long") for b in bounds]) if bounds else F.array().cast("array<long>")
    celled = keyed.withColumn("_cell", F.size(F.filter(edges, lambda b: b < F.col("_key"))))
    firsts = sorted(tuple(r) for r in celled.groupBy("_cell").agg(F.min("_key")).collect())
    # One entry for each range: its first key and the range before it.
    before = {k: firsts[i - 1][0] for i, (_, k) in enumerate(firsts)}
    own = F.struct(F.col("_cell").alias("cell"), F.lit(0).alias("guest"))
    if not before:
        return celled.withColumn("_guest", F.lit(0))
    host = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])[F.col("_key")]
    places = F.when(host.isNotNull(), F.array(own, F.struct(host.alias("cell"), F.lit(1).alias("guest")))) \
        .otherwise(F.array(own))
    return (celled.withColumn("_place", F.explode(places))
            .select(*columns, "_key", F.col("_place.cell").alias("_cell"), F.col("_place.guest").alias("_guest"))
            .repartition("_cell").sortWithinPartitions("_cell", "_guest", "_key", *columns))


RESPONSE = ("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")


def _respond(text: str, follower: str, next_sig: np.ndarray) -> tuple[tuple, np.ndarray]:
    """A text's row of ``RESPONSE``; the parse up to the edit is shared by both versions."""
    half = len(text) // 2
    head = text[:len(text) - half].encode("utf-8", "replace")
    data = text.encode("utf-8", "replace")
    edited = head + follower[:half].encode("utf-8", "replace")
    known: set[bytes] = set()
    ends: list[int] = []
    at = parse_phrases(head, 0, known, ends)
    edited_known, edited_ends = known.copy(), ends.copy()
    parse_phrases(data, at, known, ends)
    parse_phrases(edited, at, edited_known, edited_ends)
    own, other = _signature(data, ends), _signature(edited, edited_ends)
    return (len(text), sha256(edited).hexdigest(), as_text(own), as_text(other),
            likeness(own, other), likeness(own, next_sig)), own


def edit_response(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How each text's fingerprint answers to an edit: ``key`` and the columns of ``RESPONSE``.

    The edit replaces the second half of a text's code points by the first as
    many of the next text in key order. ``near_edited`` is the likeness to the
    edited text, ``near_next`` that to the next. A null text is empty; rows of
    equal keys follow each other in the order of their texts.
    """
    def respond(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Texts are read backwards within a batch, so each follower's fingerprint is at hand.
        held: list[tuple] = []
        for b in batches:
            held += zip(b["_id"], b["_text"].fillna(""), b["_cell"], b["_guest"])
            if len(held) > 1:
                yield _answers(held)
                held = held[-1:]

    def _answers(rows: list[tuple]) -> pd.DataFrame:
        out = []
        sig = signature(rows[-1][1])
        for (name, own, cell, guest), (_, follower, cell_after, _) in zip(rows[-2::-1], rows[:0:-1]):
            if guest or cell != cell_after:
                sig = signature(own)
                continue
            row, sig = _respond(own, follower, sig)
            out.append((name, *row))
        return pd.DataFrame(out, columns=["_id"] + [f.split()[0] for f in RESPONSE.split(", ")])

    cells = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    named = docs.select(F.col(key).alias("_id"), F.col(text).alias("_text"))
    kind = named.schema["_id"].dataType.simpleString()
    return (with_neighbour(named, "_id", ["_id", "_text"], cells)
            .select("_id", "_text", "_cell", "_guest")
            .mapInPandas(respond, f"_id {kind}, {RESPONSE}").withColumnRenamed("_id", key))
