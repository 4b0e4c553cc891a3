"""Streaming jobs over a data folder: the rating drop feed and the rating history read as
streams. Each job runs its stream until every available file is processed, then returns
the table the stream maintains. Running a job again resumes from its checkpoint, so it
processes only new files and never counts a file twice. Once a file it has read is replaced
or gone, it starts afresh.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.operators.effects import attach_effects, prediction
from ratingkit.operators.enrich import movie_attributes
from ratingkit.plans import store
from ratingkit.plans.jobs import apply_catalog_update, catalog_in_use
from ratingkit.plans.study import study_for
from ratingkit.sources.tables import RATING_LINES, RATINGS, read_catalog, read_ratings, table_path
from ratingkit.streaming import drops as dr
from ratingkit.streaming import running as rn


def _source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """A streamable folder for table ``name``: the table folder itself, or the data folder
    with a file-name filter when the table is a single file."""
    path = table_path(data_dir, name)
    if store.is_folder(spark, path):
        return path, None
    return data_dir, os.path.basename(path)


def _root(spark: SparkSession, data_dir: str, name: str, table: str) -> str:
    """Where stream ``name`` keeps its progress: by the path of what it reads, so that new
    files there continue it, and in a new folder each time that files it has read changed."""
    path = table_path(data_dir, table)
    source = hashlib.sha1(path.encode()).hexdigest()[:16]
    root = os.path.join(store.checkpoint_root(spark), "ratingkit-streams", f"{name}-{source}")
    start = 0
    while store.path_exists(spark, os.path.join(root, str(start + 1))):
        start += 1
    return os.path.join(root, str(start + _read_files_changed(spark, os.path.join(root, str(start)), path)))


def _read_files_changed(spark: SparkSession, root: str, path: str) -> bool:
    """True if a file that the stream at ``root`` has read is no longer at ``path`` as it was."""
    log = os.path.join(root, "_checkpoint", "sources", "0")
    if not store.path_exists(spark, log):
        return False
    same_form = lambda file: F.regexp_replace(file, "^(\\w+):/+", "$1:/")
    entry = F.from_json("value", "path string, timestamp bigint")
    read = spark.read.text(log).where(F.col("value").startswith("{")).select(entry.alias("e"))
    # The log has paths as URLs, in which a plus sign stands for itself.
    read = read.select(same_form(F.url_decode(F.replace("e.path", F.lit("+"), F.lit("%2B")))).alias("file"), F.col("e.timestamp").alias("changed"))
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    there = files.select(same_form("path").alias("file"), F.unix_millis("modificationTime").alias("changed"))
    return not read.join(there, ["file", "changed"], "left_anti").isEmpty()


def _feed(spark: SparkSession, data_dir: str) -> dr.DropFeed:
    feed = dr.DropFeed(_root(spark, data_dir, "drops", RATING_LINES))
    source, pattern = _source(spark, data_dir, RATING_LINES)
    dr.run_feed(spark, source, feed, pattern)
    return feed


def daily_feed_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily job: updates the catalog, takes in the drop files that are new, adds their ratings
    beside the history and scores them with the stored final model.

    Returns what has become of every drop file so far. A later call processes later files only.
    The model is fitted by the first call on a history and catalog; after that it is read.
    ``extended_history`` gives the history with all added ratings.
    """
    st = study_for(spark, data_dir)
    model = st.final_effects
    apply_catalog_update(spark, data_dir)
    attrs = movie_attributes(catalog_in_use(spark, data_dir)).select("movieId", "genres", "movieYear")

    def predict(rows: DataFrame) -> DataFrame:
        known = attach_effects(rows.join(attrs, "movieId", "left"), model, user_rows=model.counts.get("user"))
        return known.withColumn("prediction", prediction(model, model.effect_names()))

    feed = dr.DropFeed(_root(spark, data_dir, "daily", RATING_LINES))
    source, pattern = _source(spark, data_dir, RATING_LINES)
    history = read_ratings(spark, data_dir)
    dr.run_feed(spark, source, feed, pattern, lambda batch: dr.score_batch(feed, batch, history, predict))
    return dr.feed_report(spark, feed)


def extended_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating history and what the daily job has added to it."""
    added = dr.added_ratings(spark, dr.DropFeed(_root(spark, data_dir, "daily", RATING_LINES)))
    return read_ratings(spark, data_dir).unionByName(added.select(*dr.RECORD))


def stream_ingest_rating_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines ingested as a stream: parsed, quarantined, resent records dropped."""
    feed = _feed(spark, data_dir)
    return dr.kept_ratings(spark, feed)


def stream_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean rating of the ingested drops, lines more than 7 days late set aside
    (their counts per drop file are the side output ``late_counts``)."""
    feed = _feed(spark, data_dir)
    return dr.daily_means(spark, feed)


def stream_late_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drop file: lines, valid, resent and late lines."""
    feed = _feed(spark, data_dir)
    return dr.late_line_audit(spark, feed)


def stream_movie_running_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-movie running count and mean over the rating history read as a stream."""
    root = _root(spark, data_dir, "movie_stats", RATINGS)
    source, pattern = _source(spark, data_dir, RATINGS)
    rn.run_movie_stats(spark, source, root, pattern)
    return rn.current_movie_stats(spark, root)


def stream_new_ratings_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drop file, how many ingested ratings the final model scores and their RMSE."""
    st = study_for(spark, data_dir)
    model = st.final_effects
    rows = dr.kept_ratings(spark, _feed(spark, data_dir))
    attrs = movie_attributes(read_catalog(spark, data_dir)).select("movieId", "genres", "movieYear")
    scored = attach_effects(rows.join(attrs, "movieId", "left"), model, user_rows=model.counts.get("user"))
    return dr.model_error(scored.withColumn("prediction", prediction(model, model.effect_names())))
