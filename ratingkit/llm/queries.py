"""The operators with production parameters, each over the whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.llm import benchmark_leaks, byte_pairs, language, mixing, near_duplicates, personal_data, quality, repeated_passages, reply_trees, similar_vectors, turn_repair, web_archives
from ratingkit.llm.scratch import Scratch

#: Relative weights of the sources in a mix, in turn.
SOURCE_WEIGHTS = (5, 2, 1)
#: Size of a mix against the whole corpus, and how often a document may be repeated.
MIX_SHARE, MIX_MOST = 1.5, 2.0


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def held_out(id_column: str = "doc_id") -> Column:
    """A fifth of the documents, from which no model learns."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(False))


def language_model(spark: SparkSession, data_dir: str) -> language.LanguageModel:
    """Learned from the labelled documents that are not held out."""
    return language.train(read(spark, data_dir, "documents").where(~held_out()))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read(spark, data_dir, "documents")
    found = language.identify(docs, language_model(spark, data_dir))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its edit distance."""
    return benchmark_leaks.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document: 0 toxic, 1 poor, 2 good; kept if likely good.

    The model learns from at most `quality.MOST_RATED` labels, chosen by a hash of the id before
    their texts are looked up, so that no text is shuffled for the others.
    """
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    known = labels.select("doc_id", grade.alias("grade")).where(F.col("grade").isNotNull() & ~held_out())
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(quality.MOST_RATED)
    rated = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return quality.grade(docs, quality.train(rated, n_grades=3), least_grade=2)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the spans that patterns find,
    and all spans."""
    docs = read(spark, data_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.train(docs))
    counts = [F.regexp_count("base", F.lit(f"{kind}:")).cast("bigint").alias(f"n_{kind}") for kind in personal_data.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of the sources takes from every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count("text").alias("words"))
    plan = mixing.plan_mix(docs, SOURCE_WEIGHTS, MIX_SHARE, MIX_MOST, size=F.col("words"))
    return plan.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates.near_duplicates(read(spark, data_dir, "documents"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.95 or more."""
    return similar_vectors.similar_vectors(read(spark, data_dir, "embeddings"), cosine=0.95)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations as chats and describe what reads back from them: turns, texts
    to train on and length."""
    chats = reply_trees.format_branches(reply_trees.chain(conversations))
    chats = chats.select("tree", "chat", reply_trees.read_turns(F.col("chat")).alias("turns"), reply_trees.read_trained(F.col("chat"), F.col("loss")).alias("trained"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("chat").cast("bigint").alias("formatted_chars"),
    )


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and list the records that read back from them."""
    scratch = Scratch(spark, "web-archives")
    pages = read(spark, data_dir, "pages")
    files = scratch.save(web_archives.write_archives(pages, scratch.new_path()))
    kind = pages.schema["page_id"].dataType
    records = web_archives.read_archives(files).drop("payload")
    return records.withColumns({c: F.col(c).cast(kind) for c in ("page_id", "refers_to")}).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its passages of 400 bytes that repeat."""
    found = repeated_passages.remove_repeats(read(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Encode all documents with a byte-level vocabulary and decode them again: the number of
    tokens, and digests of the ids and of the decoded bytes.

    `ranks` is the vocabulary file; by default the one for many languages in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    pairs = byte_pairs.BytePairs(byte_pairs.read_ranks(path))
    encoded = byte_pairs.encode(read(spark, data_dir, "documents"), pairs)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2(pairs.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def repair_digests(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """Repair all conversations and describe the faults, the edits and what comes out.

    `conversations` lists the ids to report; one without messages has no faults and no edits.
    """
    repair = turn_repair.Repair(messages)
    last, first = F.max("turn"), F.min("turn")
    gaps = messages.groupBy("conv_id").agg(F.coalesce(last - first + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint").alias("gaps"))
    line = F.struct("position", F.concat("role", F.lit(":"), "text").alias("said"))
    repaired = repair.turns.groupBy("conv_id").agg(F.array_join(F.sort_array(F.collect_list(line))["said"], "\n").alias("repaired"))
    every = conversations.join(gaps, "conv_id", "left").join(repair.summary, "conv_id", "left").join(repaired, "conv_id", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    text = lambda c: F.coalesce(c, F.lit(""))
    return every.select("conv_id", *counts, text("audit").alias("audit"), F.sha2(text("repaired"), 256).alias("repaired_sha256"))
