"""Scoring, the model ladder, the penalty sweep and the comparison table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingkit.functions.columns import date_of_day, error_metrics
from ratingkit.operators.effects import MOVIE_LEVEL, EffectModel, attach_effects, prediction, with_movies
from ratingkit.operators.joins import BROADCAST_MAX_ROWS
from ratingkit.operators.penalties import SUMS_SCHEMA, residual_sums

LADDER = (
    (1, "rmse_basic_average_model", []),
    (2, "b_m_model_rmse", ["movie"]),
    (3, "b_u_model_rmse", ["movie", "user"]),
    (4, "b_g_model_rmse", ["movie", "user", "genres"]),
    (5, "b_y_model_rmse", ["movie", "user", "genres", "year"]),
)
REGULARIZED_NAME = "regularized_b_y_model_rmse"
FINAL_NAME = "final_regularized_b_y_model_rmse"
GOAL_RMSE = 0.86490

# Penalty grid of the sweep: 1.0 to 5.0 in steps of 0.1, built from integers.
LAMBDA_GRID = tuple(k / 10 for k in range(10, 51))


def score(df: DataFrame, actual: str = "rating", predicted: str = "prediction", copies: str | None = None) -> DataFrame:
    """One row: n_rows, n_unscored, rmse, mae (null when any row is unscored)."""
    return df.agg(*error_metrics(actual, predicted, copies))


def grouped_errors(df: DataFrame, keys: list[str], copies: str | None = "copies") -> DataFrame:
    """Per key: n_rows, rmse and mae of rating against prediction, null when any row of
    the group is unscored."""
    w = copies if copies and copies in df.columns else None
    out = df.groupBy(*keys).agg(*error_metrics("rating", "prediction", w))
    return out.select(*keys, "n_rows", "rmse", "mae")


def predict(rows: DataFrame, model: EffectModel, effects: list[str] | None = None, i: int = 0,
            user_rows: int | None = None, movies: DataFrame | None = None) -> DataFrame:
    """Adds ``prediction`` = mu + the named effects (all by default), unclipped.

    A key missing from an effect table gives a null prediction. ``movies`` gives the genres and
    movieYear of rows that come without them.
    """
    effects = model.effect_names() if effects is None else effects
    joined = attach_effects(rows, model, effects, user_rows=user_rows, movies=movies)
    out = joined.withColumn("prediction", prediction(model, effects, i))
    return out.select(*rows.columns, *([] if movies is None else ["genres", "movieYear"]), "prediction")


def model_ladder(validation: DataFrame, model: EffectModel, copies: str = "copies",
                 user_rows: int | None = None, movies: DataFrame | None = None) -> DataFrame:
    """Validation RMSE and MAE of the five nested models, in one pass over validation."""
    joined = attach_effects(validation, model, user_rows=user_rows, movies=movies)
    w = F.col(copies)
    aggs = [F.sum(w).alias("n")]
    for step, _, effects in LADDER:
        p = prediction(model, effects)
        err = F.col("rating") - p
        aggs += [
            F.sum(F.when(p.isNull(), w).otherwise(0)).alias(f"u{step}"),
            F.sum(w * err * err).alias(f"sq{step}"),
            F.sum(w * F.abs(err)).alias(f"ab{step}"),
        ]
    totals = joined.agg(*aggs)
    rows = []
    for step, name, _ in LADDER:
        ok = (F.col(f"u{step}") == 0) & (F.col("n") > 0)
        rows.append(F.struct(
            F.lit(step).alias("step"),
            F.lit(name).alias("Regression_Model"),
            F.when(ok, F.sqrt(F.col(f"sq{step}") / F.col("n"))).alias("RMSE"),
            F.when(ok, F.col(f"ab{step}") / F.col("n")).alias("MAE"),
        ))
    return totals.select(F.inline(F.array(*rows)))


def lambda_sweep(train: DataFrame, validation: DataFrame, mu: float, lams=LAMBDA_GRID, copies: str = "copies",
                 persist=None, movies: DataFrame | None = None) -> DataFrame:
    """Validation RMSE of the regularized four-effect model for each penalty.

    Every penalty is its own fit, but all of them share two scans. The first one sums up movies.
    The second deals all rows by user while they are narrow, and the user effects for all penalties
    are formed where the user's rows are, neither written nor shuffled. Genre and year effects are
    the same for all movies of one kind (genre combination and year), so per kind the sums of the
    residuals before them and of their squares are enough for both the fits and the scores.
    A row missing any effect makes every penalty's RMSE null.
    """
    spark = validation.sparkSession
    keep = persist or (lambda df, name: df)
    lams = tuple(float(x) for x in lams)
    c = F.col(copies)
    sums = train.groupBy("movieId").agg(F.sum(c).alias("movie_n"), F.sum(c * (F.col("rating") - F.lit(mu))).alias("movie_s"))
    attributes = train.select(*MOVIE_LEVEL).distinct() if movies is None else movies
    # A kind goes by its smallest movieId, so that no text has to accompany the ratings.
    kind = F.min("movieId").over(Window.partitionBy("genres", "movieYear"))
    level = keep(with_movies(sums, attributes).withColumn("kind", kind), "movie")

    columns = ["userId", "movieId", "rating", copies]
    rows = train.select(*columns, F.lit(True).alias("fit")).unionByName(validation.select(*columns, F.lit(False).alias("fit")))
    lookup = level.select("movieId", "kind", F.col("movie_n").cast("double"), "movie_s")
    if lookup.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS:
        rows = rows.repartition("userId").join(F.broadcast(lookup), "movieId", "left")
    else:  # This join deals rows by movie.
        rows = rows.join(lookup, "movieId", "left").repartition("userId")
    dealt = rows.select("userId", F.coalesce("kind", F.lit(0)).alias("kind"), "fit", "rating", c.cast("double").alias("copies"),
                        "movie_n", "movie_s").sortWithinPartitions("userId")
    found = dealt.mapInArrow(residual_sums(mu, lams), SUMS_SCHEMA).groupBy("kind", "fit", "lam").agg(
        *[F.sum(x).alias(x) for x in ("n", "unscored", "s", "q")])

    found = found.join(level.select("kind", "genres", "movieYear").distinct(), "kind", "left")
    lam, n = F.col("lam"), F.when(F.col("fit"), F.col("n"))
    genres, year = Window.partitionBy("lam", "genres"), Window.partitionBy("lam", "movieYear")
    found = found.withColumn("b_g", F.sum(F.when(F.col("fit"), F.col("s"))).over(genres) / (F.sum(n).over(genres) + lam))
    found = found.withColumn("b", F.col("b_g") + F.sum(F.when(F.col("fit"), F.col("s") - n * F.col("b_g"))).over(year) / (F.sum(n).over(year) + lam))
    # The sum of (residual - b) squared.
    square = F.col("q") - 2 * F.col("b") * F.col("s") + F.col("b") * F.col("b") * F.col("n")
    scores = found.where(~F.col("fit")).groupBy("lam").agg(
        F.sum("n").alias("n"), F.sum(square).alias("sq"), F.sum("unscored").alias("unscored")).collect()
    mse = {r["lam"]: r["sq"] / r["n"] for r in scores if r["n"] and not r["unscored"]}
    return spark.createDataFrame([(x, math.sqrt(max(mse[x], 0.0)) if x in mse else None) for x in lams], "lam double, rmse double")


def best_lambda(sweep: DataFrame) -> DataFrame:
    """The penalty with the smallest non-null RMSE (ties: smaller penalty); nulls if none."""
    spark = sweep.sparkSession
    best = sweep.where(F.col("rmse").isNotNull()).orderBy("rmse", "lam").limit(1)
    empty = spark.createDataFrame([(None, None)], "lam double, rmse double")
    # An empty sweep still yields one row of nulls.
    return best.unionByName(empty).orderBy(F.col("rmse").isNull(), "rmse", "lam").limit(1)


def model_comparison(spark: SparkSession, ladder: DataFrame, best: DataFrame, final_rmse: DataFrame,
                     goal: float = GOAL_RMSE) -> DataFrame:
    """Seven rows: five ladder models, the best regularized one and the final holdout score.

    Diff_from_goal = goal - RMSE, positive when the goal is met.
    """
    rows = ladder.select("step", "Regression_Model", "RMSE").unionByName(
        best.select(F.lit(6).alias("step"), F.lit(REGULARIZED_NAME).alias("Regression_Model"), F.col("rmse").alias("RMSE"))
    ).unionByName(
        final_rmse.select(F.lit(7).alias("step"), F.lit(FINAL_NAME).alias("Regression_Model"), F.col("rmse").alias("RMSE"))
    )
    return rows.select(
        F.col("step").cast("int"), "Regression_Model", F.col("RMSE").cast("double"),
        (F.lit(goal) - F.col("RMSE")).alias("Diff_from_goal"),
    )


def score_interval(scored: DataFrame, goal: float, copies: str = "copies") -> DataFrame:
    """RMSE of the column prediction with an interval of two standard errors: n_rows, n_users,
    rmse, lower, upper, verdict ('met', 'missed' or 'open' against ``goal``).

    The errors of one user belong together, so users are the sampling units. All but the
    counts are null if a row has no prediction or there are no rows; the interval and the
    verdict also with fewer than two users.
    """
    c, e = F.col(copies), F.col("rating") - F.col("prediction")
    users = scored.groupBy("userId").agg(
        F.sum(c).alias("n"), F.sum(c * e * e).alias("s"), F.count(F.when(e.isNull(), 1)).alias("unscored"))
    n, s = F.col("n").cast("double"), F.col("s")
    total = users.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_users"),
        F.coalesce(F.sum("unscored"), F.lit(0)).alias("unscored"), F.sum("s").alias("s"),
        F.sum(s * s).alias("ss"), F.sum(s * n).alias("sn"), F.sum(n * n).alias("nn"))
    rows, n_users = F.col("n_rows"), F.col("n_users")
    mse = F.when((F.col("unscored") == 0) & (rows > 0), F.col("s") / rows)
    # The sum over users of (s - mse * n) squared.
    spread = F.greatest(F.lit(0.0), F.col("ss") - 2 * F.col("mse") * F.col("sn") + F.col("mse") ** 2 * F.col("nn"))
    se = F.when(n_users > 1, F.sqrt(n_users / (n_users - 1) * spread) / rows)
    found = total.withColumn("mse", mse).withColumn("se", F.when(F.col("mse").isNotNull(), se)).select(
        "n_rows", "n_users", F.sqrt("mse").alias("rmse"),
        F.when(F.col("se").isNotNull(), F.sqrt(F.greatest(F.lit(0.0), F.col("mse") - 2 * F.col("se")))).alias("lower"),
        F.sqrt(F.col("mse") + 2 * F.col("se")).alias("upper"))
    verdict = F.when(F.col("upper") <= goal, "met").when(F.col("lower") > goal, "missed").when(F.col("upper").isNotNull(), "open")
    return found.withColumn("verdict", verdict)


def residuals_by_day(scored: DataFrame, copies: str = "copies") -> DataFrame:
    """Per UTC day of timestamp: rating_day (days since 1970-01-01), rating_date (null after
    9999-12-31), n_rows, n_scored and the mean residual of the scored rows."""
    c, residual = F.col(copies), F.col("rating") - F.col("prediction")
    day = F.expr("(timestamp - pmod(timestamp, 86400)) div 86400")
    days = scored.groupBy(day.alias("rating_day")).agg(
        F.sum(c).cast("bigint").alias("n_rows"),
        F.sum(F.when(residual.isNotNull(), c).otherwise(0)).cast("bigint").alias("n_scored"),
        F.sum(c * residual).alias("total"))
    mean = F.when(F.col("n_scored") > 0, F.col("total") / F.col("n_scored"))
    return days.select("rating_day", date_of_day("rating_day").alias("rating_date"), "n_rows", "n_scored", mean.alias("mean_residual"))
