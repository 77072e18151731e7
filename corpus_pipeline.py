"""Prepares a corpus for training: documents in, padded batches out.

Toxic documents go, then those that fail the quality rules, then all but one of
each group of near copies. The rest is mixed to target weights and packed. Each
stage is written as Parquet, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierkit.llm import jobs
from tierkit.llm.fertility import apply_quality_rules
from tierkit.llm.jaccard import marked, text_classes
from tierkit.llm.mixing import fit_domains, mix
from tierkit.llm.packing import pack
from tierkit.llm.toxicity import fit_toxicity
from tierkit.session import work_dir
from tierkit.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below one half for toxicity."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.score(F.col("text")) < 0.5)


def _copy(text: Column) -> Column:
    """A hash that tells texts apart that share an id."""
    return F.xxhash64(text.cast("binary"))


def _as_one(docs: DataFrame) -> DataFrame:
    """``docs`` as one column ``row``, so that no column of theirs clashes with one of a job's own."""
    return docs.select(F.struct("*").alias("row"))


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; equal rows share one verdict.

    Only rejected documents, and the few that share a mark with one, move.
    """
    narrow = docs.select("doc_id", "lang", "text", _copy(F.col("text")).alias("copy"))
    rejected = (apply_quality_rules(narrow, jobs.vocabulary_path(), keep=("doc_id", "copy"))
                .filter(~F.col("kept")).select("doc_id", "copy").distinct().checkpoint())
    unsure = marked(rejected, F.col("doc_id"), _copy(F.col("text")))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (_copy(F.col("row.text")) == F.col("copy"))
    return (docs.filter(~unsure)
            .unionByName(_as_one(docs.filter(unsure)).join(rejected, same, "left_anti").select("row.*")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies: the one of the smallest id, then of the smallest text hash.

    Documents without an id stay only when no document with one is like them.
    A document that leads its class and is the only row of its id and text stays
    where it is; only the others move.
    """
    alone = F.when(F.col("class").isNull(), F.struct("doc_id", "copy"))
    classes = text_classes(docs).select("doc_id", "copy", "class").checkpoint()
    leaders = (classes.groupBy("class", alone.alias("alone"))
               .agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "copy")).alias("first"))
               .select("first.doc_id", "first.copy", F.lit(True).alias("leads")))
    rows = classes.select("doc_id", "copy", F.lit(False).alias("leads"))
    unsure = (rows.unionByName(leaders).groupBy("doc_id", "copy")
              .agg(F.count_if(~F.col("leads")).alias("n"), F.max("leads").alias("leads"))
              .filter("n > 1 OR NOT leads").checkpoint())
    moves = marked(unsure.select("doc_id", "copy"), F.col("doc_id"), _copy(F.col("text")))
    copy = _copy(F.col("row.text"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (copy == F.col("copy"))
    nth = F.row_number().over(Window.partitionBy("row.doc_id", copy).orderBy(F.lit(0)))
    moved = (_as_one(docs.filter(moves)).join(unsure.filter("NOT leads"), same, "left_anti")
             .select("row", nth.alias("nth")).filter("nth = 1"))
    return docs.filter(~moves).unionByName(moved.select("row.*"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the labelled domains meet their weights."""
    weights = fit_domains(docs, read_table(spark, sf_dir, "labels"), "quality", len(jobs.DOMAIN_WEIGHTS))
    return mix(docs, weights, jobs.DOMAIN_WEIGHTS)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The length bucket and batch of every document."""
    return pack(docs, jobs.PACKING_BUCKETS, jobs.BATCH_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near copies", drop_copies),
    ("mixing", mix_domains),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; the result is the last stage's table."""
    docs = read_table(spark, sf_dir, "documents")
    root = work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{root}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
