"""Rendezvous hashing of record keys over weighted shards.

Each shard draws a number from the key's hash and its own name; the smallest
draw, scaled by the shard's weight, wins the record. A shard that is added can
only win records, never move them between the others, and a shard's share of
the keys follows its weight.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierkit.llm.numbering import number_within

# Bytes that a record takes in a shard besides its text.
RECORD_OVERHEAD = 16


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard that wins ``key``; null keys hash alike and share one shard."""
    def draw(shard: int, weight: float) -> Column:
        unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(2 ** 53))
        return F.struct((-F.ln(unit) / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard"))

    draws = [draw(s, w) for s, w in weights.items() if w > 0]
    if not draws:
        raise ValueError("No shard has a positive weight")
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def assign_shards(df: DataFrame, weights: Mapping[int, float], key: str = "doc_id",
                  out: str = "shard") -> DataFrame:
    """``df`` with the shard of each record; a column already named ``out`` is replaced."""
    return df.withColumn(out, rendezvous_shard(F.col(key), weights))


def write_shards(df: DataFrame, path: str, weights: Mapping[int, float], key: str = "doc_id") -> None:
    """Writes the records as Parquet, one folder for each shard, without moving them between tasks."""
    assign_shards(df, weights, key).write.partitionBy("shard").parquet(path)


def shard_manifest(df: DataFrame, weights: Mapping[int, float], grown: Mapping[int, float],
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per record: its size and checksum, shard, place in the shard, and shard under ``grown``.

    ``size`` is the text's UTF-8 length plus ``RECORD_OVERHEAD``; a null text
    counts as empty. ``slot`` runs from 0 in every shard without gaps.
    """
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = df.select(F.col(key), (F.octet_length(data) + RECORD_OVERHEAD).cast("long").alias("size"),
                     F.crc32(data).alias("text_crc32"),
                     rendezvous_shard(F.col(key), weights).alias("shard"))
    return (number_within(rows, "shard", "slot")
            .withColumn("grown_shard", rendezvous_shard(F.col(key), grown)))
