"""Weapon rank letters as ordered values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weapon ranks from lowest to highest.
WEAPON_RANKS = ("E", "D", "C", "B", "A", "S")


def rank_level(rank: Column) -> Column:
    """1 for E up to 6 for S; null for anything else, null included."""
    level = F.array_position(F.array(*[F.lit(r) for r in WEAPON_RANKS]), rank)
    return F.when(level > 0, level.cast("int"))


def rank_letter(level: Column) -> Column:
    """The rank letter of a level from ``rank_level``; null stays null.

    The null check is explicit: ``element_at`` over a literal array does not
    reliably return null for a null index.
    """
    return F.when(level.isNotNull(), F.element_at(F.array(*[F.lit(r) for r in WEAPON_RANKS]), level))
