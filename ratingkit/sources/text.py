"""Parsers for '::'-separated rating and catalog records.

Rating and catalog dumps ship as headerless text, one record per line, fields separated
by '::' with no quoting. A line is kept as raw text first (so nothing is lost), then split
and validated with built-in expressions; every invalid line goes to a quarantine that
keeps the raw text, so valid plus quarantined lines are exactly the input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingkit.functions.columns import parse_bigint, parse_decimal_rating

BYTE_ORDER_MARK = "﻿"

# Schema of the drop and update files read as text: one string per line.
LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType(), True)])


@dataclass
class Parsed:
    """Typed rows of the valid lines and the raw quarantined lines."""

    valid: DataFrame
    quarantine: DataFrame


def clean_line(line: str | F.Column) -> F.Column:
    """Drops one leading byte-order mark and one trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    c = F.regexp_replace(c, "^" + BYTE_ORDER_MARK, "")
    return F.regexp_replace(c, r"\r\z", "")


def _fields(line: F.Column) -> F.Column:
    return F.split(line, "::", -1)


def parse_rating_lines(lines: DataFrame, line_col: str = "line") -> Parsed:
    """Splits raw rating lines into typed ratings and a quarantine.

    A valid line has exactly four fields: userId, movieId and timestamp as plain decimal
    digits that fit a signed 64-bit integer, and rating as digits with at most one '.'
    between digits. Other columns of ``lines`` (line_id, drop_file) are carried along.
    Rating range and timestamp size are not checked; resent identical lines all stay.
    """
    keep = [c for c in lines.columns if c != line_col]
    # The split is computed once per line; each field is then read from it once.
    split = lines.select(*keep, F.col(line_col), _fields(clean_line(line_col)).alias("_f"))
    split = split.select(*keep, F.col(line_col), F.size("_f").alias("_n"),
                         *[F.get(F.col("_f"), i).alias(f"_f{i}") for i in range(4)])
    typed = split.select(
        *keep,
        F.col(line_col),
        "_n",
        parse_bigint("_f0").alias("userId"),
        parse_bigint("_f1").alias("movieId"),
        parse_decimal_rating("_f2").alias("rating"),
        parse_bigint("_f3").alias("timestamp"),
    )
    ok = (
        (F.col("_n") == 4)
        & F.col("userId").isNotNull()
        & F.col("movieId").isNotNull()
        & F.col("rating").isNotNull()
        & F.col("timestamp").isNotNull()
    )
    typed = typed.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    valid = typed.where("_ok").select(*keep, "userId", "movieId", "rating", "timestamp")
    quarantine = typed.where(~F.col("_ok")).select(*keep, F.col(line_col))
    return Parsed(valid, quarantine)


def parse_catalog_lines(lines: DataFrame, line_col: str = "line") -> Parsed:
    """Splits raw catalog lines into typed movie rows and a quarantine.

    Three fields give movieId, title, genres; two give genres null. One field (a blank
    line), four or more fields, or a movieId that is not plain decimal digits fitting a
    signed 64-bit integer make the line invalid. Titles and genres keep quotes, commas,
    colons, spaces and non-ASCII letters exactly.
    """
    keep = [c for c in lines.columns if c != line_col]
    split = lines.select(*keep, F.col(line_col), _fields(clean_line(line_col)).alias("_f"))
    split = split.select(*keep, F.col(line_col), F.size("_f").alias("_n"),
                         *[F.get(F.col("_f"), i).alias(f"_f{i}") for i in range(3)])
    typed = split.select(
        *keep,
        F.col(line_col),
        "_n",
        parse_bigint("_f0").alias("movieId"),
        F.col("_f1").alias("title"),
        F.when(F.col("_n") == 3, F.col("_f2")).alias("genres"),
    )
    ok = F.col("_n").isin(2, 3) & F.col("movieId").isNotNull()
    typed = typed.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    valid = typed.where("_ok").select(*keep, "movieId", "title", "genres")
    quarantine = typed.where(~F.col("_ok")).select(*keep, F.col(line_col))
    return Parsed(valid, quarantine)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Reads '::' text files line by line with an explicit one-column schema.

    The text source does no quote handling, so a title that starts with '"' stays one
    field. Returns the file's base name and the raw line.
    """
    df = spark.read.schema(LINE_SCHEMA).text(path)
    name = F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1)
    return df.select(name.alias("source_file"), F.col("value").alias("line"))


def read_rating_files(spark: SparkSession, path: str) -> Parsed:
    """Typed ratings and a quarantine from '::' drop files on disk.

    Each line keeps its file name as drop_file; the parse is ``parse_rating_lines``.
    """
    lines = read_text_lines(spark, path).withColumnRenamed("source_file", "drop_file")
    return parse_rating_lines(lines)


def read_catalog_files(spark: SparkSession, path: str) -> Parsed:
    """Typed movie rows and a quarantine from '::' catalog files on disk."""
    return parse_catalog_lines(read_text_lines(spark, path).withColumnRenamed("source_file", "catalog_file"))
