"""Declared schemas, keys and references of the roster and poll tables.

A ``TableSpec`` says what a loaded table must hold: its columns and their
types, which columns are required, how long strings may be, the key, and the
columns that point into other tables. The checks and the dataset loads read
these specs; nothing about a table's rules lives anywhere else.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Stat names in their usual order: hit points, strength, magic, skill,
# speed, luck, defence, resistance.
STATS = ("hp", "str", "mag", "skl", "spd", "lck", "def", "res")

# Declared string limits: descriptions 1024 characters, weapon rank 1,
# every other string 64.
NAME_LIMIT = 64
DESCRIPTION_LIMIT = 1024
RANK_LIMIT = 1


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    required: bool = True
    max_chars: int | None = None


@dataclass(frozen=True)
class Reference:
    """Columns of a child table that must match a key of a parent table."""
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    references: tuple[Reference, ...] = field(default_factory=tuple)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def has_free_text(self) -> bool:
        """Whether a column holds descriptions, which may have line breaks."""
        return any(isinstance(c.dtype, T.StringType) and (c.max_chars or DESCRIPTION_LIMIT) >= DESCRIPTION_LIMIT
                   for c in self.columns)

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


def _name(col: str, required: bool = True) -> Column:
    return Column(col, T.StringType(), required, NAME_LIMIT)


def _text(col: str) -> Column:
    return Column(col, T.StringType(), True, DESCRIPTION_LIMIT)


def _flag(col: str) -> Column:
    return Column(col, T.BooleanType(), True)


def _int(col: str, required: bool = True) -> Column:
    return Column(col, T.IntegerType(), required)


UNIT_CLASSES = TableSpec(
    "unit_classes",
    (_name("class_name"), _flag("is_east"), _flag("is_west"), _flag("is_promoted"),
     _flag("is_special"), _flag("can_be_male"), _flag("can_be_female"), _text("description")),
    key=("class_name",),
)

WEAPON_TYPES = TableSpec(
    "weapon_types",
    (_name("weapon_type"), _name("west_name"), _name("east_name")),
    key=("weapon_type",),
)

CLASS_STATS = TableSpec(
    "class_stats",
    (_name("class_name"),
     *[_int(f"base_{s}") for s in STATS],
     _int("base_mov"), _int("hit_boost"), _int("avo_boost"), _int("crt_boost"), _int("cev_boost"),
     *[_int(f"growth_{s}") for s in STATS],
     *[_int(f"max_{s}") for s in STATS]),
    key=("class_name",),
    references=(Reference(("class_name",), "unit_classes", ("class_name",)),),
)

CLASS_PROMOTIONS = TableSpec(
    "class_promotions",
    (_name("promoted_class"), _name("base_class")),
    key=("promoted_class", "base_class"),
    references=(Reference(("promoted_class",), "unit_classes", ("class_name",)),
                Reference(("base_class",), "unit_classes", ("class_name",))),
)

CLASS_WEAPONS = TableSpec(
    "class_weapons",
    (_name("class_name"), _name("weapon_type"),
     Column("max_rank", T.StringType(), True, RANK_LIMIT)),
    key=("class_name", "weapon_type"),
    references=(Reference(("class_name",), "unit_classes", ("class_name",)),
                Reference(("weapon_type",), "weapon_types", ("weapon_type",))),
)

ROSTER = TableSpec(
    "roster",
    (_name("char_id"), _name("english_name"), _flag("is_male"), _flag("is_female"),
     _flag("route_dawn"), _flag("route_dusk"), _flag("route_twilight"), _flag("is_child"),
     _name("class_name"), _int("birthday_day", required=False), _int("birthday_month", required=False),
     _text("description")),
    key=("char_id",),
    references=(Reference(("class_name",), "unit_classes", ("class_name",)),),
)

RECLASSES = TableSpec(
    "reclasses",
    (_name("char_id"), _name("base_class_name")),
    key=("char_id", "base_class_name"),
    references=(Reference(("char_id",), "roster", ("char_id",)),
                Reference(("base_class_name",), "unit_classes", ("class_name",))),
)

CHARACTER_STATS = TableSpec(
    "character_stats",
    (_name("char_id"),
     *[_int(f"growth_{s}") for s in STATS],
     *[_int(f"modifier_{s}") for s in STATS if s != "hp"]),
    key=("char_id",),
    references=(Reference(("char_id",), "roster", ("char_id",)),),
)

STARTING_STATS = TableSpec(
    "starting_stats",
    (_name("char_id"), _flag("in_dawn"), _flag("in_dusk"), _flag("in_twilight"), _name("chapter"),
     _name("class_name"), _int("base_level"), *[_int(f"base_{s}") for s in STATS]),
    key=("char_id", "in_dawn", "in_dusk", "in_twilight", "chapter"),
    references=(Reference(("char_id",), "roster", ("char_id",)),
                Reference(("class_name",), "unit_classes", ("class_name",))),
)

POLL_VOTES = TableSpec(
    "poll_votes",
    (_int("ranking"), _name("char_id"), _name("game"), _int("votes")),
    key=("char_id", "game"),
)

POLL_FLAGS = TableSpec(
    "poll_flags",
    (_name("char_id"), _name("game"), _flag("is_male"), _flag("is_female")),
    key=("char_id", "game"),
    references=(Reference(("char_id", "game"), "poll_votes", ("char_id", "game")),),
)

POLL_BALLOTS = TableSpec(
    "poll_ballots",
    (Column("ballot_id", T.LongType(), True), Column("voter_id", T.LongType(), False),
     _name("char_id"), _name("game"),
     Column("cast_at", T.TimestampType(), False), Column("received_at", T.TimestampType(), True),
     Column("channel", T.StringType(), False)),
    key=("ballot_id",),
    references=(Reference(("char_id", "game"), "poll_votes", ("char_id", "game")),),
)

# The two loads, parents before children.
ROSTER_DATASET = (UNIT_CLASSES, WEAPON_TYPES, CLASS_STATS, CLASS_PROMOTIONS, CLASS_WEAPONS,
                  ROSTER, RECLASSES, CHARACTER_STATS, STARTING_STATS)
POLL_DATASET = (POLL_VOTES, POLL_FLAGS)

SPECS = {s.name: s for s in (*ROSTER_DATASET, *POLL_DATASET, POLL_BALLOTS)}
