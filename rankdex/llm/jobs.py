"""The text operators as jobs over a data folder: job(spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankdex.llm.codes import encode_vectors
from rankdex.llm.language import fit_languages, identify_languages
from rankdex.llm.lm import score_documents
from rankdex.llm.packing import pack_documents
from rankdex.llm.repeats import cut_spans, repeated_spans
from rankdex.llm.resample import resample
from rankdex.llm.rules import fit_references, judge_quality
from rankdex.llm.shards import shard_documents
from rankdex.llm.simhash import near_duplicates
from rankdex.llm.tiling import contained_passages
from rankdex.llm.urls import filter_urls
from rankdex.sources.tables import read_table

ALLOWED_SITES = ["example.net/en/", "org/fr/"]
BLOCKED_SITES = ["net/", "example.com/de/"]


def word_tokenizer() -> str:
    """The packing tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _fold(folds: int) -> Column:
    """A fixed fold of each document, from a checksum of its id."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(folds))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark passage, with the passage and how much of it."""
    return contained_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds of the labelled ones."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_languages(documents.where(_fold(4) != 2))
    return identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "rejected")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents tokenized and packed into training sequences."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), word_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents read like text of their language."""
    documents = read_table(spark, data_dir, "documents")
    return judge_quality(documents, fit_references(documents))


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sample of documents weighted towards those that read like good labelled ones."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document, learned from four of five folds."""
    return score_documents(read_table(spark, data_dir, "documents"), _fold(5) != 1).select(
        "doc_id", (_fold(5) == 1).alias("held_out"),
        "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_text_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of what is left."""
    spans = repeated_spans(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut_spans(spans).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to keep, by their URLs."""
    return filter_urls(read_table(spark, data_dir, "pages"), ALLOWED_SITES, BLOCKED_SITES)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of near equal size."""
    return shard_documents(read_table(spark, data_dir, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in few bits."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short codes for all embeddings, and how far each is from its vector."""
    return encode_vectors(read_table(spark, data_dir, "embeddings"))
