"""Jobs over a folder of corpus tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierkit.llm.bytepair import decode_ids, encode_texts
from tierkit.llm.collocations import mine_phrases
from tierkit.llm.fertility import apply_quality_rules
from tierkit.llm.jaccard import similar_classes
from tierkit.llm.learning import key_remainder
from tierkit.llm.licences import scan_licences
from tierkit.llm.markov import score_texts
from tierkit.llm.mixing import fit_domains, mixing_rates
from tierkit.llm.packing import pack
from tierkit.llm.phrases import edit_response
from tierkit.llm.search import search
from tierkit.llm.sharding import shard_manifest
from tierkit.llm.toxicity import fit_toxicity
from tierkit.llm.wrappers import extract_articles
from tierkit.sources.tables import read_table, read_tables

SHARDS = 40
PACKING_BUCKETS = 16
BATCH_TOKENS = 65_536
# Token weights of the labelled domains, text of poor (0) and good (1) quality.
DOMAIN_WEIGHTS = {0: 0.05, 1: 0.95}


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fifth of keys.

    Documents without a key count as held out.
    """
    docs, labels = read_tables(spark, data_dir, "documents", "labels")
    held_out = F.coalesce(key_remainder(F.col("doc_id"), 5) == 0, F.lit(True))
    model = fit_toxicity(docs, labels.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents placed in equal shards by key, with the shard each would have if one more were added."""
    docs = read_table(spark, data_dir, "documents")
    manifest = shard_manifest(docs, dict.fromkeys(range(SHARDS), 1.0), dict.fromkeys(range(SHARDS + 1), 1.0))
    return manifest.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def vocabulary_path(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts, repetition and the tokeniser's verdict for every document."""
    measured = apply_quality_rules(read_table(spark, data_dir, "documents"), vocabulary_path())
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "base_failed", "kept", "chars_per_token", "fallback_share", "token_entropy")


def phrase_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrase fingerprints of every document and of a half-edited version of it."""
    return edit_response(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of the documents outside a held-out fifth of keys.

    Documents without a key count as held out.
    """
    scored = score_texts(read_table(spark, data_dir, "documents"),
                         "coalesce(crc32(cast(cast(doc_id AS string) AS binary)) % 5 <> 1, false)")
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return extract_articles(read_table(spark, data_dir, "pages"))


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rate at which each document enters a mixture of fixed domain weights."""
    docs, labels = read_tables(spark, data_dir, "documents", "labels")
    weights = fit_domains(docs, labels, "quality", len(DOMAIN_WEIGHTS))
    return mixing_rates(docs, weights, DOMAIN_WEIGHTS)


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in the paragraphs of every document."""
    return scan_licences(read_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the class of documents whose five-word shingles overlap by 80 percent."""
    return similar_classes(read_table(spark, data_dir, "documents"))


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in length buckets of least padding and batches of a fixed token budget."""
    return pack(read_table(spark, data_dir, "documents"), PACKING_BUCKETS, BATCH_TOKENS)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the text they decode to."""
    vocabulary = vocabulary_path("byte_bpe_50k.json")
    encoded = (read_table(spark, data_dir, "documents")
               .select("doc_id", encode_texts(spark, F.col("text"), vocabulary).alias("ids"))
               .select("doc_id", "ids", decode_ids(spark, F.col("ids"), vocabulary).alias("decoded")))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language over all documents."""
    return mine_phrases(read_table(spark, data_dir, "documents"))


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents most like each benchmark item by their shared terms."""
    return search(*read_tables(spark, data_dir, "documents", "benchmark"))
