"""Incremental loads: stored tables stay right while deliveries of rows arrive.

After each delivery the stored tables hold exactly the rows that a full load of
everything delivered so far would accept. Only rows whose verdict can have
changed are checked again. Within a table these are the rows of a key that came
again, and the rows that refer to a parent key which this delivery admitted or
withdrew, always with all other rows of their own key. Tables without such rows
keep their folder. All tables switch at once (``tierkit.sources.snapshots``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierkit.operators.validation import REPEATED, annotate
from tierkit.session import checkpoint_root
from tierkit.sources.snapshots import Snapshot, fresh_folder, publish_snapshot, read_snapshot
from tierkit.sources.specs import TableSpec

VIOLATIONS = T.ArrayType(T.StructType([T.StructField("rule", T.StringType()), T.StructField("column_name", T.StringType())]))
COUNTS = "delivery string, table_name string, rows_new long, rows_accepted long, rows_withdrawn long, rows_freed long"


def _stored(spark: SparkSession, spec: TableSpec, snapshot: Snapshot) -> DataFrame:
    """All delivered rows of a table with ``violations`` and ``accepted``."""
    schema = T.StructType([*spec.schema.fields, T.StructField("violations", VIOLATIONS), T.StructField("accepted", T.BooleanType())])
    folder = snapshot.tables.get(spec.name)
    return spark.read.schema(schema).parquet(folder) if folder else spark.createDataFrame([], schema)


def accepted_rows(spark: SparkSession, spec: TableSpec, store: str) -> DataFrame:
    """The accepted rows of a table as of the last whole delivery."""
    return _stored(spark, spec, read_snapshot(spark, store)).filter("accepted").select(*spec.column_names)


def rejected_rows(spark: SparkSession, spec: TableSpec, store: str) -> DataFrame:
    """The rejected rows of a table with every rule they break, as of the last whole delivery."""
    return _stored(spark, spec, read_snapshot(spark, store)).filter("NOT accepted").select(*spec.column_names, "violations")


def _equal(left: Sequence[str], right: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(a).eqNullSafe(F.col(b)) for a, b in zip(left, right)])


def _named(columns: Sequence[str], prefix: str = "_key") -> list[Column]:
    """``columns`` under names that clash with no table's columns."""
    return [F.col(c).alias(n) for c, n in zip(columns, _names(columns, prefix))]


def _names(columns: Sequence[str], prefix: str = "_key") -> list[str]:
    return [f"{prefix}{i}" for i in range(len(columns))]


def _touched(spec: TableSpec, old: DataFrame, new: DataFrame, turned: dict[str, DataFrame]) -> DataFrame:
    """Each key whose rows need a check, with its rows, its new rows and whether one ``was`` accepted.

    Only keys and references move, and the rows of a key are added up before they do.
    """
    refers = F.lit(False)
    for i, ref in enumerate(r for r in spec.references if r.parent in turned):
        parents = turned[ref.parent].select(*_named(_names(ref.columns), f"_parent{i}_"), F.lit(True).alias(f"_turned{i}"))
        old = old.join(parents, _equal(ref.columns, _names(ref.columns, f"_parent{i}_")), "left")
        refers = refers | F.col(f"_turned{i}").isNotNull()
    rows = (old.select(*_named(spec.key), refers.alias("check"), F.lit(0).alias("new"), F.col("accepted").alias("was"))
            .union(new.select(*_named(spec.key), F.lit(True), F.lit(1), F.lit(None).cast("boolean"))))
    return (rows.groupBy(*_names(spec.key))
            .agg(F.bool_or("check").alias("check"), F.count(F.lit(1)).alias("n_rows"), F.sum("new").alias("n_new"),
                 F.bool_or("was").alias("was"))
            .filter("check").drop("check"))


def deliver(spark: SparkSession, specs: Sequence[TableSpec], store: str, delivery: str,
            read: Callable[[TableSpec], DataFrame]) -> DataFrame:
    """Add the rows of one delivery to ``store``; counts per table in the columns of ``COUNTS``.

    ``specs`` lists parents before children; ``read`` gives a table's new rows.
    ``rows_withdrawn`` were stored before and no longer are; ``rows_freed`` came
    with an earlier delivery and are stored only now. A delivery that the store
    already holds changes nothing and returns no counts. A stopped one leaves the
    earlier tables as they were and can be repeated.
    """
    checkpoint_root(spark)
    before = read_snapshot(spark, store)
    if delivery in before.deliveries:
        return spark.createDataFrame([], COUNTS)
    after = Snapshot(dict(before.tables), [*before.deliveries, delivery])
    accepted: dict[str, DataFrame] = {}
    turned: dict[str, DataFrame] = {}
    counts = []
    for spec in specs:
        names = _names(spec.key)
        old = _stored(spark, spec, before)
        new = read(spec).select(*spec.column_names)
        touched = _touched(spec, old, new, turned).checkpoint()
        n_keys, n_new = touched.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_new"), F.lit(0))).head()
        n_withdrawn = n_freed = 0
        if n_keys:
            repeated = touched.select(*names, (F.col("n_rows") > 1).alias(REPEATED))
            again = old.select(*spec.column_names).union(new).join(repeated, _equal(spec.key, names))
            kept = old.join(touched.select(*names), _equal(spec.key, names), "left_anti").drop("accepted")
            after.tables[spec.name] = fresh_folder(store, spec.name)
            (kept.unionByName(annotate(again, spec, accepted)).withColumn("accepted", F.size("violations") == 0)
             .write.partitionBy("accepted").parquet(after.tables[spec.name]))
            # An accepted row is the only one of its key, so keys stand for rows.
            now = _stored(spark, spec, after).filter("accepted").select(*_named(spec.key, "_now"), F.lit(True).alias("is"))
            changed = (touched.join(now, _equal(names, _names(spec.key, "_now")), "left")
                       .filter("coalesce(was, false) <> coalesce(is, false)").select(*names, "was").checkpoint())
            n_changed, n_withdrawn, n_freed = changed.agg(F.count(F.lit(1)), F.count_if("was"), F.count_if(~F.col("was"))).head()
            if n_changed:
                turned[spec.name] = changed.select(*names)
        accepted[spec.name] = _stored(spark, spec, after).filter("accepted").select(*spec.column_names)
        counts.append((delivery, spec.name, n_new, accepted[spec.name].count(), n_withdrawn, n_freed))
    publish_snapshot(spark, store, after)
    return spark.createDataFrame(counts, COUNTS)
