"""Prepare the documents of a data folder for training a language model.

Every stage works on all rows that the one before it kept, and is written before the next one
reads it, so that lost work is redone from the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.llm import benchmark_leaks, language, mixing, near_duplicates, personal_data, queries
from ratingkit.llm.scratch import Scratch


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in none of the languages that the labelled ones are in."""
    labelled = docs.where(~queries.held_out())
    model = language.train(labelled)
    return language.keep_identified(docs, model, language.least_fit(labelled, model))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return benchmark_leaks.remove_leaks(docs, queries.read(spark, sf_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by placeholders."""
    redacted = personal_data.redact_documents(docs, personal_data.train(docs))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source reaches its target."""
    return mixing.mix_sources(docs, weights=queries.SOURCE_WEIGHTS, share=queries.MIX_SHARE, most=queries.MIX_MOST)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The prepared corpus, from the table `documents` in `sf_dir`."""
    docs = queries.read(spark, sf_dir, "documents")
    written = Scratch(spark, "corpus")
    for _, stage in STAGES:
        docs = written.save(stage(spark, docs, sf_dir))
    return docs
