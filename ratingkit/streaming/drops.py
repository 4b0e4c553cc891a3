"""Continuous ingestion of rating drop lines, with batch-idempotent side outputs.

The drop feed is read as a file stream with an explicit schema. Each micro-batch writes,
to its own ``batch_id=B`` folder,

1. the lines that don't parse (a quarantine),
2. of each record, the line with the smallest line_id in the batch,
3. the numbers of lines and of valid lines per drop file.

Reading combines the batches: of a record that several batches hold, the line with the
smallest line_id is kept, and everything else is computed from the kept rows. Results so
don't depend on the order of files or on where one batch ends and the next begins, and a
batch never reads what earlier ones wrote. A batch replayed after a failure replaces its own
output; Spark's checkpoint records which batches committed.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingkit.functions.columns import date_of_day
from ratingkit.plans import store
from ratingkit.sources.text import parse_rating_lines

DROP_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), True),
    T.StructField("drop_file", T.StringType(), True),
    T.StructField("line", T.StringType(), True),
])
RECORD = ["userId", "movieId", "rating", "timestamp"]

# A long history is read in few batches, each with many files at once.
FILES_PER_BATCH = 1000

# Files are read however old they are: without this, Spark skips those changed more than a
# week before the newest one.
FILE_AGE = "36500d"

# Days a kept row may trail its file's date before it counts as late.
AUDIT_LATE_DAYS = 1
DAILY_LATE_DAYS = 7


def file_date(drop_file: str | F.Column) -> F.Column:
    """The date written in a drop file name such as 'ratings-20081001.dat'."""
    c = F.col(drop_file) if isinstance(drop_file, str) else drop_file
    return F.to_date(F.regexp_extract(c, r"(\d{8})", 1), "yyyyMMdd")


def _day(ts: F.Column) -> F.Column:
    return F.floor(ts.cast("double") / F.lit(86400)).cast("long")


def late_days() -> F.Column:
    """Whole days from the rating's UTC date to its file's date."""
    return F.unix_date(file_date("drop_file")).cast("long") - F.col("rating_day")


@dataclass
class DropFeed:
    """Folders of one ingestion."""

    root: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def batch_path(self, name: str, batch_id: int) -> str:
        return os.path.join(self.root, name, f"batch_id={batch_id}")


def process_batch(feed: DropFeed, batch: DataFrame, batch_id: int) -> None:
    """Parses one micro-batch and writes its rows and counts."""
    batch = batch.persist()
    try:
        parsed = parse_rating_lines(batch)
        store.write_table(parsed.quarantine, feed.batch_path("quarantine", batch_id))
        first = parsed.valid.groupBy(*RECORD).agg(F.min(F.struct("line_id", "drop_file")).alias("first"))
        store.write_table(first.select("first.*", *RECORD), feed.batch_path("ratings", batch_id))
        lines = batch.groupBy("drop_file").agg(F.count(F.lit(1)).alias("n_lines"))
        n_valid = parsed.valid.groupBy("drop_file").agg(F.count(F.lit(1)).alias("n_valid"))
        store.write_table(lines.join(n_valid, "drop_file", "left"), feed.batch_path("lines", batch_id))
    finally:
        batch.unpersist()


def drop_stream(spark: SparkSession, source: str, pattern: str | None = None) -> DataFrame:
    """The drop lines of ``source`` (a folder of Parquet files) as a stream."""
    reader = spark.readStream.schema(DROP_SCHEMA).option("maxFilesPerTrigger", FILES_PER_BATCH).option("maxFileAge", FILE_AGE)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(source)


def run_feed(spark: SparkSession, source: str, feed: DropFeed, pattern: str | None = None,
             after: Callable[[int], None] | None = None) -> None:
    """Processes every drop file not yet processed, then stops (restartable any time).

    ``after(batch_id)`` is called once a batch is written, and before it counts as processed."""
    stream = drop_stream(spark, source, pattern)

    def process(batch: DataFrame, batch_id: int) -> None:
        process_batch(feed, batch, batch_id)
        if after:
            after(batch_id)

    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", feed.path("_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _read(spark: SparkSession, feed: DropFeed, name: str, schema: str) -> DataFrame:
    path = feed.path(name)
    if not store.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def kept_ratings(spark: SparkSession, feed: DropFeed) -> DataFrame:
    """The typed drop rows of all committed batches, each record once."""
    df = _read(spark, feed, "ratings", "line_id bigint, drop_file string, userId bigint, movieId bigint, "
                                       "rating double, timestamp bigint, batch_id int")
    first = df.groupBy(*RECORD).agg(F.min(F.struct("line_id", "drop_file")).alias("first"))
    return first.select("first.*", *RECORD)


def score_batch(feed: DropFeed, batch_id: int, history: DataFrame, predict: Callable[[DataFrame], DataFrame]) -> None:
    """Writes the batch's records that are not in ``history``, with their predictions."""
    rows = store.read_table(history.sparkSession, feed.batch_path("ratings", batch_id))
    new = rows.join(history.select(*RECORD), RECORD, "left_anti")
    store.write_table(predict(new).select("line_id", "drop_file", *RECORD, "prediction"), feed.batch_path("added", batch_id))


def added_ratings(spark: SparkSession, feed: DropFeed) -> DataFrame:
    """What the drops add to the history, each record once, with its prediction."""
    df = _read(spark, feed, "added", "line_id bigint, drop_file string, userId bigint, movieId bigint, rating double, "
                                     "timestamp bigint, prediction double, batch_id int")
    first = df.groupBy(*RECORD).agg(F.min(F.struct("line_id", "drop_file", "prediction")).alias("first"))
    return first.select("first.*", *RECORD)


def feed_report(spark: SparkSession, feed: DropFeed) -> DataFrame:
    """Per drop file: lines, invalid, repeated and added ones, those scored, and their RMSE."""
    lines = _read(spark, feed, "lines", "drop_file string, n_lines bigint, n_valid bigint, batch_id int")
    lines = lines.groupBy("drop_file").agg(F.sum("n_lines").alias("n_lines"), F.coalesce(F.sum("n_valid"), F.lit(0)).alias("n_valid"))
    error = F.col("rating") - F.col("prediction")
    added = added_ratings(spark, feed).groupBy("drop_file").agg(
        F.count(F.lit(1)).alias("n"), F.count("prediction").alias("scored"), F.sqrt(F.avg(error * error)).alias("rmse"))
    n_added = F.coalesce("n", F.lit(0))
    return lines.join(added, "drop_file", "left").select(
        "drop_file", "n_lines", (F.col("n_lines") - F.col("n_valid")).alias("n_invalid"), (F.col("n_valid") - n_added).alias("n_repeated"),
        n_added.alias("n_added"), F.coalesce("scored", F.lit(0)).alias("n_scored"), "rmse")


def _dated(spark: SparkSession, feed: DropFeed) -> DataFrame:
    return kept_ratings(spark, feed).withColumn("rating_day", _day(F.col("timestamp"))).withColumn("late", late_days())


def quarantine(spark: SparkSession, feed: DropFeed) -> DataFrame:
    df = _read(spark, feed, "quarantine", "line_id bigint, drop_file string, line string, batch_id int")
    return df.select("line_id", "drop_file", "line")


def daily_means(spark: SparkSession, feed: DropFeed) -> DataFrame:
    """Per UTC day with on-time rows: rating_day (days since 1970-01-01), rating_date (null after
    9999-12-31, where timestamps in milliseconds fall), n_rows and mean_rating."""
    on_time = _dated(spark, feed).where(F.col("late") <= DAILY_LATE_DAYS)
    out = on_time.groupBy("rating_day").agg(F.count(F.lit(1)).alias("n_rows"), F.avg("rating").alias("mean_rating"))
    return out.select("rating_day", date_of_day("rating_day").alias("rating_date"), "n_rows", "mean_rating")


def late_counts(spark: SparkSession, feed: DropFeed) -> DataFrame:
    """The side output of the daily means: rows set aside as late, per drop file."""
    late = _dated(spark, feed).where(F.col("late") > DAILY_LATE_DAYS)
    return late.groupBy("drop_file").agg(F.count(F.lit(1)).alias("n_late"))


def late_line_audit(spark: SparkSession, feed: DropFeed) -> DataFrame:
    """Per drop file: lines, valid lines, resent lines, late kept lines, largest lateness."""
    lines = _read(spark, feed, "lines", "drop_file string, n_lines bigint, n_valid bigint, batch_id int")
    lines = lines.groupBy("drop_file").agg(F.sum("n_lines").alias("n_lines"), F.coalesce(F.sum("n_valid"), F.lit(0)).alias("n_valid"))
    kept = _dated(spark, feed).groupBy("drop_file").agg(
        F.count(F.lit(1)).alias("n_kept"), F.count_if(F.col("late") > AUDIT_LATE_DAYS).alias("n_late"),
        F.max("late").cast("int").alias("max_late_days"))
    out = lines.join(kept, "drop_file", "left")
    return out.select("drop_file", "n_lines", "n_valid", (F.col("n_valid") - F.coalesce("n_kept", F.lit(0))).alias("n_resent"),
                      F.coalesce("n_late", F.lit(0)).alias("n_late"), "max_late_days")


def model_error(scored: DataFrame) -> DataFrame:
    """Per drop file: rows, scored rows and RMSE/MAE over the scored ones, from kept rows
    with a ``prediction``."""
    err = F.col("rating") - F.col("prediction")
    return scored.groupBy("drop_file").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("prediction").alias("n_scored"),
        F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae"))
