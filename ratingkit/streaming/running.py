"""Per-movie running statistics over a rating table read as a stream.

A streaming aggregation keeps count, sum and latest timestamp per movie in Spark's state
store; the checkpoint keeps that state across restarts. In update mode each micro-batch
emits only the movies it changed; ``foreachBatch`` writes them to the batch's own
folder (overwrite, so a replayed batch is idempotent), and the current table is the
latest emitted row of every movie.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingkit.plans import store
from ratingkit.streaming.drops import FILE_AGE

RATING_SCHEMA = T.StructType([
    T.StructField("userId", T.LongType(), True),
    T.StructField("movieId", T.LongType(), True),
    T.StructField("rating", T.DoubleType(), True),
    T.StructField("timestamp", T.LongType(), True),
])


def running_movie_stats(stream: DataFrame) -> DataFrame:
    """The streaming aggregate: per movie with non-null ratings, count, sum and last timestamp."""
    rated = stream.where(F.col("rating").isNotNull())
    return rated.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("rating").alias("sum_rating"), F.max("timestamp").alias("last_ts"))


def run_movie_stats(spark: SparkSession, source: str, root: str, pattern: str | None = None) -> None:
    """Consumes every unprocessed rating file of ``source`` and stops (restartable)."""
    reader = spark.readStream.schema(RATING_SCHEMA).option("maxFilesPerTrigger", 1000).option("maxFileAge", FILE_AGE)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    agg = running_movie_stats(reader.parquet(source))

    def write(batch: DataFrame, batch_id: int) -> None:
        store.write_table(batch, os.path.join(root, "updates", f"batch_id={batch_id}"))

    query = (
        agg.writeStream.outputMode("update").foreachBatch(write)
        .option("checkpointLocation", os.path.join(root, "_checkpoint"))
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()


def current_movie_stats(spark: SparkSession, root: str) -> DataFrame:
    """The latest emitted statistics of every movie: movieId, n_rows, sum, mean, last_ts."""
    path = os.path.join(root, "updates")
    if not store.path_exists(spark, path):
        return spark.createDataFrame([], "movieId bigint, n_rows bigint, sum_rating double, mean_rating double, last_ts bigint")
    u = spark.read.parquet(path)
    w = Window.partitionBy("movieId").orderBy(F.col("batch_id").desc())
    latest = u.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return latest.select("movieId", F.col("n_rows").cast("bigint"), "sum_rating",
                         (F.col("sum_rating") / F.col("n_rows")).alias("mean_rating"), "last_ts")
