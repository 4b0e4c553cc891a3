"""Stages hold no text per rating, and the penalty sweep keeps no table of users."""

import os

import pytest

from ratingkit.operators import effects as fx
from ratingkit.operators import evaluation as ev
from ratingkit.operators.enrich import ENRICHED_COLUMNS
from ratingkit.plans import jobs, store
from ratingkit.plans.study import study_for


@pytest.fixture
def folder(spark, workdir):
    rated = [(u, m, float((u * m) % 5 + 1), 1_000_000 + 86_400 * u + m) for u in range(40) for m in range(12) if (u + m) % 3]
    movies = [(m, f"Film {m} ({1990 + m % 4})", ("Drama", "Comedy|Drama", "Action")[m % 3]) for m in range(11)]
    spark.createDataFrame(rated + rated[:25], "userId long, movieId long, rating double, timestamp long").write.parquet(os.path.join(workdir, "movie_ratings.parquet"))
    spark.createDataFrame(movies, "movieId long, title string, genres string").write.parquet(os.path.join(workdir, "movie_catalog.parquet"))
    return workdir


def test_stages_of_ratings_hold_numbers_only(spark, folder):
    st = study_for(spark, folder)
    rows = jobs.three_way_split(spark, folder)
    assert rows.columns == [*ENRICHED_COLUMNS, "split"]
    assert rows.where("title is null").count() == rows.where("movieId = 11").count() > 0
    assert rows.count() == spark.read.parquet(os.path.join(folder, "movie_ratings.parquet")).count()
    for name in ("enriched", "holdout_drawn", "holdout_stage", "validation_drawn", "split"):
        columns = store.read_table(spark, st.path(name)).columns
        assert not {"title", "genres", "movieYear", "rating_date"} & set(columns), name


def test_each_record_is_in_a_part_once(spark, folder):
    records = study_for(spark, folder).split_records
    assert records.count() == records.select("userId", "movieId", "rating", "timestamp", "split").distinct().count()


def test_the_sweep_writes_no_user_effects_for_all_penalties(spark, folder):
    st = study_for(spark, folder)
    assert jobs.lambda_sweep(spark, folder).where("rmse is not null").count() == len(st.config.lambdas)
    assert store.exists(spark, st.path("sweep_effects_movie"))
    assert not store.exists(spark, st.path("sweep_effects_user"))
    tuned = st.tuned_effects
    row = jobs.prediction_errors(spark, folder).first()
    assert tuned.lams == (st.best_lam,) and row["rmse"] == pytest.approx(st.best["rmse"])


def test_the_split_is_checked_without_texts(spark, folder, monkeypatch):
    seen = []
    check = jobs.sp.coverage_violations
    monkeypatch.setattr(jobs.sp, "coverage_violations", lambda *tables: seen.extend(tables) or check(*tables))
    assert {r.violations for r in jobs.split_coverage_check(spark, folder).collect()} == {0}
    assert len(seen) == 2 and not any({"title", "genres"} & set(t.columns) for t in seen)


def test_preferences_shuffle_ratings_only_while_they_hold_numbers(spark, folder, monkeypatch):
    plans = []
    sums = jobs.genre_preferences

    def planned(*args):
        liked = sums(*args)
        plans.append(liked._jdf.queryExecution().executedPlan().toString())
        return liked

    monkeypatch.setattr(jobs, "genre_preferences", planned)
    assert jobs.user_genre_preferences(spark, folder).count() > 0
    shuffles = [line for line in plans[0].splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 1 and "REPARTITION_BY_COL" in shuffles[0]


def test_the_sweep_sums_up_kinds_of_movies_whatever_the_batches(spark, folder, monkeypatch):
    st = study_for(spark, folder)
    train, validation = st.part_records("train"), st.part_records("validation")
    tables = {}

    def keep(df, name):
        tables[name] = df
        return df

    monkeypatch.setattr("ratingkit.operators.penalties.ROWS_AT_ONCE", 7)
    lams = (0.0, 1.5, 4.0)
    rmse = {r.lam: r.rmse for r in ev.lambda_sweep(train, validation, st.mu, lams, persist=keep, movies=st.movies).collect()}
    # No table has a column per penalty, and one row per kind is summed up, not one per movie.
    assert list(tables) == ["movie"] and "v0" not in tables["movie"].columns
    assert tables["movie"].select("kind").distinct().count() == tables["movie"].select("genres", "movieYear").distinct().count()
    for lam in lams:
        model = fx.fit_sequential(train, st.mu, (lam,), movies=st.movies)
        assert rmse[lam] == pytest.approx(ev.score(ev.predict(validation, model, movies=st.movies), copies="copies").first().rmse)


def test_a_stranger_or_an_unknown_movie_leaves_the_sweep_without_scores(spark, folder):
    st = study_for(spark, folder)
    train, validation = st.part_records("train"), st.part_records("validation")
    for user, movie in ((999, 1), (1, 999)):
        more = spark.createDataFrame([(user, movie, 4.0, 0, "validation", 1)], validation.select(
            "userId", "movieId", "rating", "timestamp", "split", "copies").schema)
        rows = ev.lambda_sweep(train, validation.unionByName(more), st.mu, (1.0, 2.0), movies=st.movies).collect()
        assert [tuple(r) for r in rows] == [(1.0, None), (2.0, None)]
