"""Prepares a document table for training in five stages.

Each stage takes the documents that the one before kept, written to the shared
folder and read back. The last one returns packed token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankdex.llm.jobs import word_tokenizer
from rankdex.llm.language import fit_languages, identify_languages
from rankdex.llm.packing import pack_documents
from rankdex.llm.repeats import cut_spans, repeated_spans
from rankdex.llm.simhash import near_duplicates
from rankdex.llm.storage import saved
from rankdex.llm.tiling import contained_passages
from rankdex.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no known language; a missing lang is filled in."""
    judged = identify_languages(docs, fit_languages(docs)).where("not rejected")
    return judged.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates.

    Documents without an id cannot be told apart by it and stay.
    """
    first = saved(near_duplicates(docs).select("component_id").distinct(), "first-documents")
    kept = docs.join(first.hint("merge"), docs.doc_id == first.component_id, "left_semi")
    copy = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    return kept.withColumn("copy", copy).where("copy = 1").select(*docs.columns).union(docs.where("doc_id is null"))


def remove_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts long passages that occur more than once out of the texts."""
    cut = cut_spans(repeated_spans(docs), as_text=True).withColumnRenamed("kept", "text")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark passage."""
    leaks = contained_passages(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(saved(leaks, "leaks"), "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenizes the documents and packs them into sequences."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", remove_repeated_text),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to the documents table of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
