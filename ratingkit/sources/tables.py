"""Readers for the rating tables, with the column types every operator expects.

Each reader selects and casts only its own columns, so Spark prunes the Parquet scan to
them and later filters are pushed into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RATINGS = "movie_ratings"
CATALOG = "movie_catalog"
RATING_LINES = "rating_lines"
CATALOG_LINES = "catalog_lines"

RATING_COLUMNS = ("userId", "movieId", "rating", "timestamp")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def _typed(df: DataFrame, types: dict[str, str]) -> DataFrame:
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in types.items()])


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating history: userId, movieId, rating, timestamp (epoch seconds)."""
    df = spark.read.parquet(table_path(data_dir, RATINGS))
    return _typed(df, {"userId": "bigint", "movieId": "bigint", "rating": "double", "timestamp": "bigint"})


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movie catalog: movieId (unique), title, genres."""
    df = spark.read.parquet(table_path(data_dir, CATALOG))
    return _typed(df, {"movieId": "bigint", "title": "string", "genres": "string"})


def read_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rating drop lines: line_id, drop_file, line."""
    df = spark.read.parquet(table_path(data_dir, RATING_LINES))
    return _typed(df, {"line_id": "bigint", "drop_file": "string", "line": "string"})


def read_catalog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw catalog update lines: line_id, line."""
    df = spark.read.parquet(table_path(data_dir, CATALOG_LINES))
    return _typed(df, {"line_id": "bigint", "line": "string"})
