"""Fit the rating model on all earlier years and score each next year, for all years at once.

The models share their scans of the ratings: every sum is formed once per test year, over the
rows of earlier years only, and an effect table carries one value per test year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingkit.operators.effects import MOVIE_LEVEL
from ratingkit.operators.joins import null_safe_join

_COUNTS = ["year INT", "n_train BIGINT", "n_test BIGINT", "n_scored BIGINT", "rmse DOUBLE", "mean_rmse DOUBLE"]


def yearly_backtest(rows: DataFrame, lam: float, persist, copies: str = "copies") -> DataFrame:
    """One row per calendar year of rating_date but the first: year, n_train, n_test, n_scored,
    rmse of the model and mean_rmse of the train mean alone, over the scored rows.

    ``rows`` is the compact model input. Each model is mu plus the four effects with penalty
    ``lam``, fitted on all rows of earlier years. A row is scored if all its keys occur in them;
    both errors are null if none is. ``persist(df, name)`` writes a table and reads it back.
    """
    rows = rows.select("userId", *MOVIE_LEVEL, "rating", F.year("rating_date").alias("year"), copies).where(F.col("year").isNotNull())
    c = F.col(copies)
    totals = rows.groupBy("year").agg(F.sum(c).alias("n"), F.sum(c * F.col("rating")).alias("s")).orderBy("year").collect()
    years = [r["year"] for r in totals[1:]]
    if not years:
        return rows.sparkSession.createDataFrame([], ", ".join(_COUNTS))
    sizes = [sum(r["n"] for r in totals[: k + 1]) for k in range(len(years))]
    means = [sum(r["s"] for r in totals[: k + 1]) / n for k, n in enumerate(sizes)]
    models = range(len(years))

    def sums(value, name: str) -> list[Column]:
        """``value(k)`` summed over the train rows of each model k."""
        return [F.sum(F.when(F.col("year") < years[k], value(k))).alias(f"{name}{k}") for k in models]

    def effects(table: DataFrame, key: str) -> DataFrame:
        """s / (n + lam) per model as the array ``{key}_effect``; null where the key has no train row."""
        values = [F.when(F.col(f"n{k}") > 0, F.col(f"s{k}") / (F.col(f"n{k}") + F.lit(float(lam)))) for k in models]
        return persist(table.select(key, F.array(*values).alias(f"{key}_effect")), f"{key}_effect")

    def total(table: DataFrame, key: str, rest=lambda k: F.col(f"r{k}")) -> DataFrame:
        return table.groupBy(key).agg(*[F.sum(f"n{k}").alias(f"n{k}") for k in models], *[F.sum(rest(k)).alias(f"s{k}") for k in models])

    residual = lambda k: c * (F.col("rating") - F.lit(means[k]))
    count = lambda k: c
    level = rows.groupBy(*MOVIE_LEVEL).agg(*sums(count, "n"), *sums(residual, "r"))
    movie = effects(total(level, "movieId"), "movieId")
    with_movie = rows.join(movie, "movieId")
    after_movie = lambda k: residual(k) - c * F.get("movieId_effect", F.lit(k))
    user = effects(with_movie.groupBy("userId").agg(*sums(count, "n"), *sums(after_movie, "s")), "userId")
    after_user = lambda k: after_movie(k) - c * F.get("userId_effect", F.lit(k))
    level = with_movie.join(user, "userId").groupBy(*MOVIE_LEVEL).agg(*sums(count, "n"), *sums(after_user, "r"))
    level = persist(level, "residuals")
    genres = effects(total(level, "genres"), "genres")
    after_genres = lambda k: F.col(f"r{k}") - F.col(f"n{k}") * F.get("genres_effect", F.lit(k))
    year = effects(total(null_safe_join(level, genres, ["genres"]), "movieYear", after_genres), "movieYear")

    # A test row belongs to one model, the one of its year.
    model = F.array_position(F.array(*map(F.lit, years)), F.col("year")).cast("int") - 1
    tests = rows.where(F.col("year") > totals[0]["year"]).withColumn("model", model)
    tests = tests.join(movie, "movieId", "left").join(user, "userId", "left")
    tests = null_safe_join(null_safe_join(tests, genres, ["genres"]), year, ["movieYear"])
    effect = sum((F.get(f"{key}_effect", F.col("model")) for key in ("movieId", "userId", "genres", "movieYear")), F.lit(0.0))
    off = F.col("rating") - F.get(F.array(*map(F.lit, means)), F.col("model"))
    scored = tests.select("model", "year", copies, off.alias("off"), effect.alias("effect"))
    known = F.when(F.col("effect").isNotNull(), c)
    error = F.col("off") - F.col("effect")
    out = scored.groupBy("year", "model").agg(
        F.sum(c).cast("bigint").alias("n_test"), F.coalesce(F.sum(known), F.lit(0)).cast("bigint").alias("n_scored"),
        F.sqrt(F.sum(known * error * error) / F.sum(known)).alias("rmse"), F.sqrt(F.sum(known * F.col("off") ** 2) / F.sum(known)).alias("mean_rmse"))
    n_train = F.get(F.array(*[F.lit(n).cast("bigint") for n in sizes]), F.col("model"))
    return out.select("year", n_train.alias("n_train"), "n_test", "n_scored", "rmse", "mean_rmse")
