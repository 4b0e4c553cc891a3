"""Variants of the sequential fit: single-tag genre effects, and effects as features of other models.

The tag step works on the movie-level table of a fit (one row per movieId, genres, movieYear with
row counts and residual sums), so it never touches the rating rows again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.functions.columns import split_tags
from ratingkit.operators.effects import MOVIE_LEVEL, EffectModel, attach_effects, fit_sequential, prediction, weighted_mean
from ratingkit.operators.joins import broadcast_if_within, null_safe_join

#: What other models learn from: the four effects, rating counts of movie and user, year and day.
FEATURES = ["b_m", "b_u", "b_g", "b_y", "movie_rows", "user_rows", "movieYear_f", "day"]


def single_tag_effects(level: DataFrame, lam: float = 0.0, residual: str = "R0") -> DataFrame:
    """Genre effect per single tag: sum of residuals over (row, tag) pairs / (pairs + lam).

    ``level`` has genres, n (rows) and ``residual`` (their residual sum after mean, movie
    and user effects). A tag repeated within one genre string counts once per occurrence;
    null genres form the tag null.
    """
    tags = level.select(F.explode_outer(split_tags("genres")).alias("tag"), "n", F.col(residual).alias("_r"))
    out = tags.groupBy("tag").agg(F.sum("n").alias("n_rows"), F.sum("_r").alias("_s"))
    return out.select("tag", F.col("n_rows").cast("bigint"), (F.col("_s") / (F.col("n_rows") + F.lit(float(lam)))).alias("b_t"))


def movie_tag_term(level: DataFrame, tag_effects: DataFrame) -> DataFrame:
    """Per movie-level row, the mean of its tags' effects (the single-tag genre term)."""
    tags = level.select(*MOVIE_LEVEL, F.posexplode_outer(split_tags("genres")).alias("_p", "tag"))
    joined = null_safe_join(tags, broadcast_if_within(tag_effects.select("tag", "b_t")), ["tag"], "left")
    return joined.groupBy(*MOVIE_LEVEL).agg(
        F.when(F.count(F.lit(1)) == F.count("b_t"), F.avg("b_t")).alias("b_tag"))


def effect_features(rows: DataFrame, model: EffectModel) -> DataFrame:
    """Adds ``FEATURES`` from a fitted model, and its own prediction as ``effects_prediction``."""
    movie_n = model.tables["movie"].select("movieId", F.col("n_rows").alias("movie_rows"))
    user_n = model.tables["user"].select("userId", F.col("n_rows").alias("user_rows"))
    x = attach_effects(rows, model, user_rows=model.counts.get("user"))
    x = x.join(broadcast_if_within(movie_n), "movieId", "left").join(user_n, "userId", "left")
    return x.select(
        *rows.columns,
        F.col("movie_v0").alias("b_m"), F.col("user_v0").alias("b_u"), F.col("genres_v0").alias("b_g"),
        F.col("year_v0").alias("b_y"), prediction(model, model.effect_names()).alias("effects_prediction"),
        F.col("movie_rows").cast("double"), F.col("user_rows").cast("double"),
        F.coalesce(F.col("movieYear"), F.lit(0)).cast("double").alias("movieYear_f"),
        F.unix_date("rating_date").cast("double").alias("day"),
    )


def out_of_fold_features(train: DataFrame, lam: float, persister: Callable[[str], Callable], folds: int = 3) -> DataFrame:
    """The train rows with ``FEATURES`` that don't know their ratings.

    All ratings that a user gives a movie are in one fold. The effects of a fold's rows are fitted
    on the other folds, so a rating is in no feature of its own row. An effect or count that the
    other folds don't know is 0. ``persister(name)`` gives what writes the tables of a fit.
    """
    fold = F.pmod(F.xxhash64("userId", "movieId"), F.lit(folds))
    parts = []
    for k in range(folds):
        others = train.where(fold != k)
        mu, _ = weighted_mean(others)
        model = fit_sequential(others, mu, (lam,), persist=persister(f"fold_{k}_of_{folds}"))
        parts.append(effect_features(train.where(fold == k), model))
    return reduce(DataFrame.unionByName, parts).na.fill(0.0, subset=FEATURES)
