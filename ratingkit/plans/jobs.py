"""Named jobs over a data folder holding movie_ratings, movie_catalog, rating_lines and
catalog_lines as Parquet tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Model-related jobs share
one ``RatingStudy`` per folder, so the enriched input, the labelled split and the fitted
effects are written once (under the session's checkpoint folder) and read by all later
jobs. Jobs that must write their result do so under the study folder and return the
table read back.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.functions.columns import utc_date
from ratingkit.operators import evaluation as ev
from ratingkit.operators import profile as pr
from ratingkit.operators import quality as qa
from ratingkit.operators import split as sp
from ratingkit.operators.backtest import yearly_backtest as backtest_years
from ratingkit.operators.effects import EFFECTS, EffectModel, attach_effects, effect_rows, prediction
from ratingkit.operators.enrich import ENRICHED_COLUMNS, enrich_records, movie_attributes
from ratingkit.operators.history import FEATURES, add_history
from ratingkit.operators.joint import joint_ridge_effects
from ratingkit.operators.recommend import list_quality, top_k_unrated, top_per_tag
from ratingkit.operators.similar import similar_movies as most_similar
from ratingkit.operators.smooth import local_quadratic
from ratingkit.operators.tastes import genre_preferences
from ratingkit.plans import store
from ratingkit.plans.published import in_use, publish
from ratingkit.plans.study import RatingStudy, study_for
from ratingkit.sources.tables import (
    CATALOG, CATALOG_LINES, RATING_LINES, read_catalog, read_catalog_lines, read_rating_lines, read_ratings, table_path)
from ratingkit.sources.text import parse_catalog_lines, parse_rating_lines

RECORD = ["userId", "movieId", "rating", "timestamp"]


def _study(spark: SparkSession, data_dir: str) -> RatingStudy:
    return study_for(spark, data_dir)


def _rows(st: RatingStudy, df: DataFrame, stage: str) -> DataFrame:
    return st.expand(df, stage)


# -- catalog and raw history ---------------------------------------------------------------

def extract_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release year of every catalog movie, read from the end of its title."""
    return qa.catalog_years(read_catalog(spark, data_dir))


def title_year_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog titles without a clean '(YYYY)' ending, with the year the models read."""
    return qa.title_year_anomalies(read_catalog(spark, data_dir))


def movie_genre_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per movie and genre tag."""
    return qa.movie_genre_tags(read_catalog(spark, data_dir))


def genre_order_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag sets spelled as several genre strings, which the models treat as different keys."""
    return qa.genre_order_variants(read_catalog(spark, data_dir))


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated movies missing from the catalog."""
    return qa.orphan_ratings(read_ratings(spark, data_dir), read_catalog(spark, data_dir))


def latest_rating_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current rating of every (user, movie) pair."""
    return qa.latest_rating_per_pair(read_ratings(spark, data_dir))


def rating_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row data-quality summary of the rating history."""
    return qa.rating_quality_report(read_ratings(spark, data_dir), read_catalog(spark, data_dir))


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user activity over the whole rating history."""
    return qa.user_activity_profile(read_ratings(spark, data_dir))


def movie_popularity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-movie popularity and spread over the model input."""
    return qa.movie_popularity_profile(_study(spark, data_dir).enriched)


# -- text feeds ----------------------------------------------------------------------------

def load_ratings_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings from the raw drop lines; invalid lines are written to a quarantine."""
    st = _study(spark, data_dir)
    parsed = parse_rating_lines(read_rating_lines(spark, data_dir))
    st.stage(st.feed_name("rating_lines_quarantine", RATING_LINES), lambda: parsed.quarantine)
    return st.stage(st.feed_name("rating_lines_typed", RATING_LINES), lambda: parsed.valid)


def load_catalog_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed movie rows from the raw catalog update lines; invalid lines are quarantined."""
    st = _study(spark, data_dir)
    parsed = parse_catalog_lines(read_catalog_lines(spark, data_dir))
    st.stage(st.feed_name("catalog_lines_quarantine", CATALOG_LINES), lambda: parsed.quarantine)
    return st.stage(st.feed_name("catalog_lines_typed", CATALOG_LINES), lambda: parsed.valid)


def apply_catalog_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog with the update applied. It takes the place of the catalog in use, which
    ``catalog_in_use`` reads: whole at any time, and still the old one if this job stops."""
    merged = qa.apply_catalog_update(read_catalog(spark, data_dir), load_catalog_text(spark, data_dir))
    made_from = {t: store.version(spark, table_path(data_dir, t)) for t in (CATALOG, CATALOG_LINES)}
    folder = publish(spark, _published(spark, data_dir, CATALOG), made_from, lambda path: store.write_table(merged, os.path.join(path, CATALOG)))
    return store.read_table(spark, os.path.join(folder, CATALOG))


def _published(spark: SparkSession, data_dir: str, name: str) -> str:
    """The folder of the versions of ``name`` that belong to a data folder."""
    source = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return os.path.join(store.checkpoint_root(spark), "ratingkit-published", source, name)


def catalog_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog after the latest update; the one in the data folder if there was none."""
    found = in_use(spark, _published(spark, data_dir, CATALOG))
    if found is None:
        return read_catalog(spark, data_dir)
    return store.read_table(spark, os.path.join(found[0], CATALOG)).select("movieId", "title", "genres")


def merge_duplicate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog with movies listed under several ids brought together under the smallest, and
    the number of ratings of each. The catalog and the history with the kept ids are written."""
    st = _study(spark, data_dir)
    movies = st.stage("merged_movies", lambda: qa.merge_duplicate_movies(read_catalog(spark, data_dir)))
    history = st.stage("merged_history", lambda: qa.with_kept_ids(read_ratings(spark, data_dir), movies))
    rated = history.groupBy("movieId").agg(F.count(F.lit(1)).alias("n"))
    return movies.join(rated, "movieId", "left").withColumn("n_rows", F.coalesce("n", F.lit(0))).drop("n")


def merge_rating_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating history with new, not yet present drop records appended once."""
    st = _study(spark, data_dir)
    feed = load_ratings_text(spark, data_dir)
    merged = qa.merge_rating_drops(read_ratings(spark, data_dir), feed)
    return st.stage(st.feed_name("ratings_merged", RATING_LINES), lambda: merged)


# -- model input and splits ----------------------------------------------------------------

def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rated row with title, genres, release year and rating date (written once)."""
    st = _study(spark, data_dir)
    return _rows(st, st.enriched, "enriched").select(*ENRICHED_COLUMNS)


def rating_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rated row with what was known of its user, movie, genres and year before it was made:
    a table to train models on, in which no feature holds the answer (written once)."""
    st = _study(spark, data_dir)
    rows = st.enriched.select(*RECORD, "genres", "movieYear", "copies")
    out = st.stage("rating_history_features", lambda: add_history(rows, F.col("copies")).select(*RECORD, *FEATURES, "copies"), ("copies",))
    return _rows(st, out, "rating_history_features")


def stratum_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartile strata of the rating over the model input, with their row counts."""
    st = _study(spark, data_dir)
    return sp.strata_table(spark, st.records, st.holdout_strata)


def approx_stratum_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate rating quartiles within 0.1% of the rows in rank; exact min and max."""
    st = _study(spark, data_dir)
    return sp.approx_quartiles(_rows(st, st.records, "enriched"), "rating", 0.001)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact stratified draw of the first split stage (p = 0.1, seed 'holdout-1')."""
    st = _study(spark, data_dir)
    return _rows(st, st.holdout_stage.select(*RECORD, "drawn", "copies"), "holdout_stage")


def cold_start_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first stage after the cold-start repair: side 'dev' or 'holdout'."""
    st = _study(spark, data_dir)
    return _rows(st, st.holdout_stage.select(*RECORD, "side", "copies"), "holdout_stage")


def moved_back_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drawn rows the repair returned to training, with the reason."""
    st = _study(spark, data_dir)
    moved = st.holdout_stage.where(F.col("drawn") & (F.col("side") == "dev"))
    return _rows(st, moved.select(*RECORD, "reason", "copies"), "holdout_stage")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input labelled 'dev' or 'holdout' by the first split stage; each side is written
    as a table of its own."""
    st = _study(spark, data_dir)
    labelled = enrich_records(st.holdout_stage.select(*RECORD, F.col("side").alias("split"), "copies"), st.movies)

    def side(name: str) -> DataFrame:
        return st.stage(f"{name}_rows", lambda: _rows(st, labelled.where(F.col("split") == name), "holdout_stage"))

    return side("dev").unionByName(side("holdout"))


def three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input labelled 'train', 'validation' or 'holdout' (written once)."""
    st = _study(spark, data_dir)
    return st.split_rows().select(*ENRICHED_COLUMNS, "split")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, users, movies, mean rating and time range of each split."""
    st = _study(spark, data_dir)
    s = st.split_records
    c = F.col("copies")
    return s.groupBy("split").agg(
        F.sum(c).cast("bigint").alias("n_rows"),
        F.countDistinct("userId").alias("n_users"),
        F.countDistinct("movieId").alias("n_movies"),
        (F.sum(c * F.col("rating")) / F.sum(c)).alias("mean_rating"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def split_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts of the split laws; raises when any count is not zero."""
    st = _study(spark, data_dir)
    # Titles, genres and years follow from movieId on both sides, so equal records are equal rows.
    out = sp.coverage_violations(st.records, st.split_records)
    rows = out.collect()
    bad = [r["check"] for r in rows if r["violations"]]
    if bad:
        raise AssertionError(f"split laws violated: {', '.join(bad)}")
    return spark.createDataFrame([tuple(r) for r in rows], "check string, violations bigint")


# -- dev profiles --------------------------------------------------------------------------

def item_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings and mean rating per movie in dev."""
    return pr.key_means(_study(spark, data_dir).part_records("train", "validation"), ["movieId"])


def user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings and mean rating per user in dev."""
    return pr.key_means(_study(spark, data_dir).part_records("train", "validation"), ["userId"])


def release_year_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings and mean rating per release year in dev (null year is a row)."""
    return pr.key_means(_study(spark, data_dir).dev, ["movieYear"])


def daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings and mean rating per UTC rating day in dev."""
    return pr.key_means(_study(spark, data_dir).dev, ["rating_date"])


def tag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean per single genre tag in dev, a rating counted once per tag."""
    return pr.tag_stats(_study(spark, data_dir).dev)


def genre_year_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings and mean per genre tag and release year in dev."""
    t = pr.tag_table(_study(spark, data_dir).dev, ["movieYear"])
    return t.select("tag", "movieYear", F.col("n").cast("bigint").alias("n_rows"), (F.col("s") / F.col("n")).alias("mean_rating"))


def category_error_bars(spark: SparkSession, data_dir: str, min_count: int = 50000) -> DataFrame:
    """Mean ± two standard errors per genre combination with at least ``min_count`` dev rows."""
    return pr.category_error_bars(_study(spark, data_dir).dev, min_count)


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dev ratings in right-closed bins of width 0.25, empty bins included."""
    return pr.rating_histogram(_study(spark, data_dir).part_records("train", "validation"))


def item_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-bin histogram of per-movie dev means."""
    return pr.value_histogram(item_means(spark, data_dir), "mean_rating", 30)


def user_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-bin histogram of per-user dev means."""
    return pr.value_histogram(user_means(spark, data_dir), "mean_rating", 30)


def release_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """LOESS curve through the yearly dev means (each year weight 1)."""
    pts = release_year_means(spark, data_dir).where(F.col("movieYear").isNotNull())
    return local_quadratic(pts, "movieYear", "mean_rating")


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """LOESS curve through the daily dev means, x in days since 1970-01-01."""
    pts = daily_means(spark, data_dir).select(F.unix_date("rating_date").alias("x"), "mean_rating")
    return local_quadratic(pts, "x", "mean_rating")


def trend_confidence_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% bands around the release-year and daily trend curves, in one job."""
    years = release_year_means(spark, data_dir).where(F.col("movieYear").isNotNull()).select(
        F.lit("release_year").alias("trend"), F.col("movieYear").cast("double").alias("x"), "mean_rating")
    days = daily_means(spark, data_dir).select(
        F.lit("daily").alias("trend"), F.unix_date("rating_date").cast("double").alias("x"), "mean_rating")
    return local_quadratic(years.unionByName(days), "x", "mean_rating", keys=["trend"], band=True)


PROFILE_TABLES = (
    "rating_histogram", "item_mean_histogram", "user_mean_histogram", "tag_stats", "category_error_bars",
    "release_year_means", "daily_means", "release_year_trend", "daily_trend",
)


def profile_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the nine dev profile tables of one split and lists each with its row count."""
    st = _study(spark, data_dir)
    jobs = {
        "rating_histogram": rating_histogram, "item_mean_histogram": item_mean_histogram,
        "user_mean_histogram": user_mean_histogram, "tag_stats": tag_stats,
        "category_error_bars": category_error_bars, "release_year_means": release_year_means,
        "daily_means": daily_means, "release_year_trend": release_year_trend, "daily_trend": daily_trend,
    }
    rows = []
    for name in PROFILE_TABLES:
        table = st.stage(name, lambda job=jobs[name]: job(spark, data_dir))
        rows.append((name, st.rows(name) if st.rows(name) is not None else table.count()))
    return spark.createDataFrame(rows, "table_name string, n_rows bigint")


# -- model ---------------------------------------------------------------------------------

def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean train rating and the train row count."""
    m = _study(spark, data_dir).train_mean
    return spark.createDataFrame([(m["mu"], m["n_rows"])], "mu double, n_rows bigint")


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and MAE of predicting the train mean for every validation rating."""
    st = _study(spark, data_dir)
    scored = st.part_records("validation").select("rating", "copies", F.lit(st.mu).alias("prediction"))
    s = ev.score(scored, copies="copies")
    return s.select(F.lit(st.mu).alias("mu"), "rmse", "mae", F.col("n_rows").alias("n_scored"))


def _effect(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    model = _study(spark, data_dir).train_effects
    key = dict((n, k) for n, k, _ in EFFECTS)[name]
    value = dict((n, v) for n, _, v in EFFECTS)[name]
    return model.tables[name].select(key, F.col("v0").alias(value), F.col("n_rows").cast("bigint"))


def item_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unregularized movie effect on train."""
    return _effect(spark, data_dir, "movie")


def user_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unregularized user effect on train."""
    return _effect(spark, data_dir, "user")


def category_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unregularized genre-combination effect on train."""
    return _effect(spark, data_dir, "genres")


def year_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unregularized release-year effect on train."""
    return _effect(spark, data_dir, "year")


def regularized_effects(spark: SparkSession, data_dir: str, lam: float = 3.0) -> DataFrame:
    """The four effects on train shrunk with one penalty, fitted in order."""
    return effect_rows(_study(spark, data_dir).regularized_effects(lam))


def joint_additive_effects(spark: SparkSession, data_dir: str, lam: float = 3.0) -> DataFrame:
    """The jointly optimal ridge fit of mu and the four effects on train, at one penalty.

    Where the sequential fit estimates each effect once on the residual of the earlier
    ones, this solves the whole penalized least-squares problem, so no effect absorbs
    what another explains better. The table is written once per penalty and reused.
    """
    st = _study(spark, data_dir)
    train = st.train.select("userId", "movieId", "genres", "movieYear", "rating", "copies")

    def build():
        effects, _ = joint_ridge_effects(train, lam, tol=1e-7)
        return effects

    return st.stage(f"joint_effects_{float(lam)!r}", build)


def model_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE and MAE of the five nested unregularized models."""
    return _study(spark, data_dir).ladder


def lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of the regularized model for penalties 1.0 to 5.0 by 0.1."""
    return _study(spark, data_dir).sweep


def best_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """The penalty with the lowest validation RMSE, and that RMSE."""
    b = _study(spark, data_dir).best
    return spark.createDataFrame([(b["lam"], b["rmse"])], "lam double, rmse double")


def _predicted_validation(st: RatingStudy) -> DataFrame:
    model = st.tuned_effects
    cols = ["userId", "movieId", "rating", "timestamp", "genres", "movieYear", "copies", "prediction"]
    return st.predicted(st.part_records("validation"), model).select(*cols)


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation rows with the tuned regularized model's prediction."""
    st = _study(spark, data_dir)
    return _rows(st, _predicted_validation(st), "split")


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and MAE of the tuned model on validation, null when any row is unscored."""
    st = _study(spark, data_dir)
    return ev.score(_predicted_validation(st), copies="copies")


def final_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published refit: dev, best penalty, residuals of the frozen train effects."""
    return effect_rows(_study(spark, data_dir).final_effects)


def sequential_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regularized model refitted on dev with dev's own mean, as the report describes."""
    st = _study(spark, data_dir)
    return effect_rows(st.sequential_effects, include_mu=True, mu_rows=st.dev_mean["n_rows"])


def holdout_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE and MAE of the published refit."""
    h = _study(spark, data_dir).final_holdout
    return spark.createDataFrame([(h["n_rows"], h["rmse"], h["mae"])], "n_rows bigint, rmse double, mae double")


def sequential_holdout_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE and MAE of the refit the report describes."""
    st = _study(spark, data_dir)
    return st.holdout_score(st.sequential_effects)


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every holdout rating with the published model's prediction and error (written)."""
    st = _study(spark, data_dir)

    def build():
        p = st.holdout_predictions()
        return p.withColumn("error", F.col("prediction") - F.col("rating"))

    out = st.stage("holdout_predictions", build, ("copies",))
    cols = ["userId", "movieId", "timestamp", "rating", "genres", "movieYear", "prediction", "error"]
    return _rows(st, out.select(*cols, "copies"), "holdout_predictions")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-row RMSE table against the goal."""
    return _study(spark, data_dir).comparison()


def full_rating_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job from tables to the comparison table, written stage by stage.

    Each stage is read back if an earlier run wrote it, so a stopped run resumes from the
    last written stage and a rerun gives the same rows.
    """
    st = _study(spark, data_dir)
    return st.stage("model_comparison", st.comparison)


# -- error analysis ------------------------------------------------------------------------

def holdout_score_interval(spark: SparkSession, data_dir: str, goal: float = ev.GOAL_RMSE) -> DataFrame:
    """Holdout RMSE of both final models with an interval of two standard errors, and whether
    it meets the goal beyond chance."""
    st = _study(spark, data_dir)
    published = ev.score_interval(st.holdout_predictions(st.final_effects), goal)
    sequential = ev.score_interval(st.holdout_predictions(st.sequential_effects), goal)
    return published.select(F.lit("published").alias("model"), "*").unionByName(
        sequential.select(F.lit("sequential").alias("model"), "*"))


def per_genre_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation error of the tuned model per single genre tag."""
    st = _study(spark, data_dir)
    p = _predicted_validation(st)
    return ev.grouped_errors(p.select(F.explode_outer(F.split("genres", r"\|", -1)).alias("tag"), "rating", "prediction", "copies"), ["tag"])


def per_user_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation error of the tuned model per user, with the user's train rows."""
    st = _study(spark, data_dir)
    e = ev.grouped_errors(_predicted_validation(st), ["userId"]).withColumnRenamed("n_rows", "n_validation")
    n_train = st.part_records("train").groupBy("userId").agg(F.sum("copies").cast("bigint").alias("n_train"))
    out = e.join(n_train, "userId", "left")
    return out.select("userId", "n_validation", F.coalesce("n_train", F.lit(0)).cast("bigint").alias("n_train"), "rmse", "mae")


def per_movie_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation error of the tuned model per movie, with title and train rows."""
    st = _study(spark, data_dir)
    e = ev.grouped_errors(_predicted_validation(st), ["movieId"]).withColumnRenamed("n_rows", "n_validation")
    n_train = st.part_records("train").groupBy("movieId").agg(F.sum("copies").cast("bigint").alias("n_train"))
    titles = read_catalog(spark, data_dir).select("movieId", "title")
    out = e.join(n_train, "movieId", "left").join(titles, "movieId", "left")
    return out.select("movieId", "title", "n_validation", F.coalesce("n_train", F.lit(0)).cast("bigint").alias("n_train"),
                      "rmse", "mae")


def residual_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean validation residual of the tuned model per UTC rating day."""
    st = _study(spark, data_dir)
    p = _predicted_validation(st).where(F.col("prediction").isNotNull())
    c = F.col("copies")
    out = p.groupBy(utc_date("timestamp").alias("rating_date")).agg(
        F.sum(c).alias("n"), F.sum(c * (F.col("rating") - F.col("prediction"))).alias("s"))
    return out.select("rating_date", F.col("n").cast("bigint").alias("n_rows"), (F.col("s") / F.col("n")).alias("mean_residual"))


# -- using the final model -----------------------------------------------------------------

def _movie_part(st: RatingStudy, catalog: DataFrame) -> DataFrame:
    """The movie-side effects b_m, b_g and b_y of every movie with a final movie effect. An
    uncatalogued movie has null genres and year, which have effects of their own."""
    model = st.final_effects
    attrs = movie_attributes(catalog).select("movieId", "genres", "movieYear")
    attrs = model.tables["movie"].select("movieId").join(attrs, "movieId", "left")
    scored = attach_effects(attrs, model, ["movie", "genres", "year"])
    return scored.select(
        "movieId", F.col("movie_v0").alias("b_m"), F.col("genres_v0").alias("b_g"), F.col("year_v0").alias("b_y"),
    ).where(F.col("b_m").isNotNull() & F.col("b_g").isNotNull() & F.col("b_y").isNotNull())


def _predict_new(st: RatingStudy, new: DataFrame) -> DataFrame:
    """Ratings that are not in the model input, with the final model's prediction."""
    rows = new.join(movie_attributes(st.catalog()).select("movieId", "genres", "movieYear"), "movieId", "left")
    model = st.final_effects
    return attach_effects(rows, model, user_rows=model.counts.get("user")).withColumn(
        "prediction", prediction(model, model.effect_names()))


def score_new_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid newly arrived rating predicted by the final model (null when unknown)."""
    p = _predict_new(_study(spark, data_dir), load_ratings_text(spark, data_dir))
    return p.select("line_id", "userId", "movieId", "rating", "prediction",
                    (F.col("rating") - F.col("prediction")).alias("error"))


def rating_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean residual of the final model per rating day, over the holdout and the new ratings
    that the drops add to the history. A drift shows that the model needs a new fit."""
    st = _study(spark, data_dir)
    added = merge_rating_drops(spark, data_dir).where(F.col("origin") == "feed").select(*RECORD)
    cols = ["timestamp", "rating", "prediction", "copies"]
    rows = st.holdout_predictions().select(*cols).unionByName(
        _predict_new(st, added).withColumn("copies", F.lit(1).cast("bigint")).select(*cols))
    return ev.residuals_by_day(rows)


def top_k_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per dev user, the ten unrated movies with the highest final-model score."""
    st = _study(spark, data_dir)
    model = st.final_effects
    movies = _movie_part(st, read_catalog(spark, data_dir))
    movie_scores = movies.select("movieId", (F.col("b_m") + F.col("b_g") + F.col("b_y")).alias("movie_score"))
    users = model.tables["user"].select("userId", F.col("v0").alias("b_u"))
    rated = st.part_records("train", "validation").select("userId", "movieId").distinct()
    out = top_k_unrated(movie_scores, rated, users, k).join(users, "userId")
    score = F.lit(model.mu) + F.col("b_u") + F.col("movie_score")
    return out.select("userId", "rank", "movieId", score.alias("score"))


def recommendation_quality(spark: SparkSession, data_dir: str, k: int = 10, least: float = 4.0) -> DataFrame:
    """How many of the movies that users liked in the holdout are on their lists, for the final
    model's recommendations ('model') and for the most rated movies ('popular').

    A user's relevant movies are those rated ``least`` or higher in the holdout and not in dev.
    """
    st = _study(spark, data_dir)
    rated = st.part_records("train", "validation").select("userId", "movieId").distinct()
    liked = st.part_records("holdout").where(F.col("rating") >= least).select("userId", "movieId").distinct()
    liked = st.stage(f"liked_in_holdout_{float(least)!r}", lambda: liked.join(rated, ["userId", "movieId"], "left_anti"))
    users = liked.select("userId").distinct()
    volume = st.part_records("train", "validation").groupBy("movieId").agg(F.sum("copies").cast("double").alias("movie_score"))
    candidates = _movie_part(st, read_catalog(spark, data_dir)).select("movieId").join(volume, "movieId")
    popular = top_k_unrated(candidates, rated.join(users, "userId", "left_semi"), users, k)
    model = top_k_recommendations(spark, data_dir, k).join(users, "userId", "left_semi")
    lists = model.select(F.lit("model").alias("list"), "userId", "rank", "movieId").unionByName(
        popular.select(F.lit("popular").alias("list"), "userId", "rank", "movieId"))
    return list_quality(lists, liked, ["model", "popular"], k)


def user_genre_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The genres that each user likes more or less than the final model expects, most liked first."""
    st = _study(spark, data_dir)
    rows = st.part_records("train", "validation").select("userId", "movieId", "rating", "copies")
    # Dealt by user while they hold numbers only, the rows stay where they are for all sums and ranks.
    predicted = st.predicted(rows.repartition("userId"), st.final_effects)
    return st.stage("user_genre_preferences", lambda: genre_preferences(predicted, st.best_lam))


def similar_movies(spark: SparkSession, data_dir: str, k: int = 10, lam: float = 3.0) -> DataFrame:
    """Per movie, the ten movies that the same users rate most alike."""
    return most_similar(latest_rating_per_pair(spark, data_dir), k, lam)


def yearly_backtest(spark: SparkSession, data_dir: str, lam: float = 3.0) -> DataFrame:
    """Error of the model in each year when it is fitted on all years before."""
    st = _study(spark, data_dir)
    return backtest_years(st.enriched, lam, st.persister(f"backtest_{float(lam)!r}"))


def model_refresh_run(spark: SparkSession, data_dir: str, test_files: int = 7) -> DataFrame:
    """Compares the final model with one that is fitted anew with the feed's ratings, on the
    ratings of the latest ``test_files`` drop files, and puts the better one in use.

    The test ratings take no part in a fit. ``model_in_use`` reads the model that was kept.
    Every stage is written, so a stopped run goes on from the last one.
    """
    current = _study(spark, data_dir)
    lines = load_ratings_text(spark, data_dir)
    first = lines.groupBy(*RECORD).agg(F.min(F.struct("line_id", "drop_file")).alias("line")).select(*RECORD, "line.*")
    new = current.stage(current.feed_name("new_ratings", RATING_LINES), lambda: first.join(read_ratings(spark, data_dir), RECORD, "left_anti"))
    names = read_rating_lines(spark, data_dir).select("drop_file").distinct().orderBy(F.desc("drop_file")).limit(test_files)
    latest = F.col("drop_file").isin([r["drop_file"] for r in names.collect()])
    folder = current.path(current.feed_name(f"refreshed_{test_files}", RATING_LINES))
    refreshed = RatingStudy(spark, data_dir, current.config, folder, new.where(~latest).select(*RECORD))

    tests = new.where(latest).select("line_id", *RECORD)
    one = _predict_new(current, tests).select("line_id", "rating", F.col("prediction").alias("current"))
    two = _predict_new(refreshed, tests).select("line_id", F.col("prediction").alias("refreshed"))
    both = one.join(two, "line_id")
    known = F.col("current").isNotNull() & F.col("refreshed").isNotNull()
    error = lambda m: F.sqrt(F.avg(F.when(known, (F.col("rating") - F.col(m)) ** 2))).alias(f"{m}_rmse")
    found = both.agg(F.count(F.lit(1)).alias("n"), F.count("current").alias("current"), F.count("refreshed").alias("refreshed"),
                     error("current"), error("refreshed")).first()
    better = found["n"] > 0 and found["refreshed_rmse"] is not None and found["refreshed_rmse"] < found["current_rmse"]
    _use_model(spark, data_dir, refreshed if better else current)
    rows = [(name, st.best_lam, found["n"], found[name], found[f"{name}_rmse"], better == (name == "refreshed"))
            for name, st in (("current", current), ("refreshed", refreshed))]
    return spark.createDataFrame(rows, "model string, lam double, n_rows bigint, n_scored bigint, rmse double, kept boolean")


def _use_model(spark: SparkSession, data_dir: str, st: RatingStudy) -> None:
    model = st.final_effects

    def write(folder: str) -> None:
        for name, table in model.tables.items():
            store.write_table(table, os.path.join(folder, name))

    publish(spark, _published(spark, data_dir, "model"), {"mu": model.mu, "lam": st.best_lam, "study": st.root}, write)


def model_in_use(spark: SparkSession, data_dir: str) -> EffectModel | None:
    """The model that the latest refresh kept; None before the first."""
    found = in_use(spark, _published(spark, data_dir, "model"))
    if found is None:
        return None
    folder, mark = found
    tables = {name: store.read_table(spark, os.path.join(folder, name)) for name, _, _ in EFFECTS}
    return EffectModel(mark["mu"], (mark["lam"],), tables)


def shrunk_movie_ranking(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ten catalogued movies per genre tag by their regularized final movie effect."""
    st = _study(spark, data_dir)
    movie = st.final_effects.tables["movie"].select("movieId", F.col("v0").alias("b_m"), F.col("n_rows").cast("bigint"))
    movies = movie.join(read_catalog(spark, data_dir).select("movieId", "title", "genres"), "movieId")
    return top_per_tag(movies, "b_m", k, ["title", "n_rows"]).select("tag", "rank", "movieId", "title", "b_m", "n_rows")

