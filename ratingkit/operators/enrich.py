"""Model input: ratings with catalog attributes, release year and rating day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.functions.columns import release_year, utc_date

ENRICHED_COLUMNS = ["userId", "movieId", "rating", "timestamp", "title", "genres", "movieYear", "rating_date"]
RECORD_COLUMNS = ["userId", "movieId", "rating", "timestamp"]


def movie_attributes(catalog: DataFrame) -> DataFrame:
    """movieId, title, genres and the release year read from the title, once per movie.

    Deriving the year on the catalog side costs one expression per movie instead of one
    per rating.
    """
    return catalog.select("movieId", "title", "genres", release_year("title").alias("movieYear"))


def enrich_ratings(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every rating with a non-null value, with title, genres, movieYear and rating_date.

    Repeated rows, re-ratings and off-scale values stay. A rating of a movie missing from
    the catalog stays, with null title, genres and year. The catalog is joined as a
    many-to-one lookup; Spark broadcasts it when its size allows, and otherwise adaptive
    execution splits the partitions of hot movies.
    """
    attrs = movie_attributes(catalog)
    rated = ratings.where(F.col("rating").isNotNull())
    out = rated.join(attrs, "movieId", "left")
    return out.select(
        "userId", "movieId", "rating", "timestamp", "title", "genres", "movieYear",
        utc_date("timestamp").alias("rating_date"),
    )


def enrich_records(records: DataFrame, movies: DataFrame) -> DataFrame:
    """Compact records enriched like ``enrich_ratings``, with their other columns (such as the
    count of copies) after that. ``movies`` are ``movie_attributes``."""
    others = [c for c in records.columns if c not in ENRICHED_COLUMNS]
    return records.join(movies, "movieId", "left").withColumn("rating_date", utc_date("timestamp")).select(*ENRICHED_COLUMNS, *others)
