"""Incremental loads against full loads of everything delivered so far."""

from __future__ import annotations

import pytest
from conftest import spark_rows
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierkit.operators.deliveries import accepted_rows, deliver
from tierkit.sources.snapshots import read_snapshot
from tierkit.sources.specs import SPECS, Column, Reference, TableSpec
from tierkit.sources.tables import read_table


# These tables carry every kind of rule.
SPECS = tuple(SPECS[name] for name in ("unit_classes", "class_promotions", "roster", "reclasses", "character_stats"))


def part(spark, folder, spec, wanted):
    """The rows of a table that fall into the ``wanted`` thirds, by a hash of the row."""
    rows = read_table(spark, folder, spec.name).select(*spec.column_names)
    return rows.filter(F.pmod(F.xxhash64(*spec.column_names), F.lit(3)).isin(list(wanted)))


def plain(df):
    return spark_rows(df.select(*[F.to_json(c).alias(c) if c == "violations" else F.col(c) for c in df.columns]))


PARENTS = TableSpec("parents", (Column("p", T.StringType()),), ("p",))
CHILDREN = TableSpec("children", (Column("c", T.StringType()), Column("p", T.StringType())), ("c",),
                     (Reference(("p",), "parents", ("p",)),))


def test_a_stopped_delivery_leaves_the_earlier_tables(spark, scratch):
    # Made-up parents and children: the second delivery frees "b" and, by a repeated key, withdraws "a".
    first = {"parents": [("x",)], "children": [("a", "x"), ("b", "y")]}
    second = {"parents": [("y",), ("x",)], "children": [("c", "y")]}

    def reader(tables, stop_at=None):
        def read(spec):
            if spec.name == stop_at:
                raise RuntimeError("stopped")
            return spark.createDataFrame(tables[spec.name], ", ".join(f"{c} string" for c in spec.column_names))
        return read

    def children():
        return sorted(r.c for r in accepted_rows(spark, CHILDREN, scratch).collect())

    deliver(spark, (PARENTS, CHILDREN), scratch, "1", reader(first))
    assert children() == ["a"]
    with pytest.raises(RuntimeError):
        deliver(spark, (PARENTS, CHILDREN), scratch, "2", reader(second, "children"))
    assert children() == ["a"] and accepted_rows(spark, PARENTS, scratch).count() == 1
    counts = [tuple(r)[1:] for r in deliver(spark, (PARENTS, CHILDREN), scratch, "2", reader(second)).collect()]
    assert counts == [("parents", 2, 1, 1, 0), ("children", 1, 2, 1, 1)]
    assert children() == ["b", "c"]
    assert deliver(spark, (PARENTS, CHILDREN), scratch, "2", reader(second)).count() == 0
    assert children() == ["b", "c"] and read_snapshot(spark, scratch).deliveries == ["1", "2"]


def test_a_delivery_reads_its_rows_twice_at_most(spark, scratch):
    reads = spark.sparkContext.accumulator(0)

    def read(spec):
        def passed(batches):
            for b in batches:
                reads.add(len(b))
                yield b
        rows = spark.range(100).select(*[F.col("id").cast("string").alias(c) for c in spec.column_names])
        return rows.mapInPandas(passed, rows.schema)

    counts = [tuple(r)[1:] for r in deliver(spark, (PARENTS, CHILDREN), scratch, "1", read).collect()]
    assert counts == [("parents", 100, 100, 0, 0), ("children", 100, 100, 0, 0)]
    assert reads.value <= 2 * 200
