"""Twelve hand-split ratings whose effects are exact fractions."""

from fractions import Fraction as Q

import pytest
from pyspark.sql import functions as F

from ratingkit.functions.columns import release_year
from ratingkit.operators import evaluation as ev
from ratingkit.operators import effects as fx

MOVIES = [(1, "Alpha (1995)", "A|B"), (2, "Beta (2000)", "A|B"), (3, "Gamma (1995)", "B"), (4, "Delta (2000)", "C")]
TRAIN = [(1, 1, 5.0), (1, 2, 4.0), (1, 3, 3.5), (2, 1, 4.5), (2, 4, 2.0), (3, 2, 3.0), (3, 3, 2.0), (4, 4, 4.0)]
VALIDATION = [(2, 3, 3.0), (3, 1, 3.5)]
HOLDOUT = [(1, 4, 4.0), (4, 2, 4.5)]


@pytest.fixture(scope="module")
def parts(spark):
    movies = spark.createDataFrame(MOVIES, "movieId bigint, title string, genres string").select(
        "movieId", "genres", release_year("title").alias("movieYear"))

    def table(rows):
        df = spark.createDataFrame(rows, "userId bigint, movieId bigint, rating double")
        return df.join(movies, "movieId").withColumn("copies", F.lit(1).cast("bigint"))

    return table(TRAIN), table(VALIDATION), table(HOLDOUT)


def _values(model, name, key, i=0):
    return {r[key]: r[f"v{i}"] for r in model.tables[name].collect()}


def _close(got, want):
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(float(want[k]), abs=1e-12), k


def test_unregularized_and_regularized_effects(parts):
    train, _, _ = parts
    mu, n = fx.weighted_mean(train)
    assert mu == 3.5 and n == 8
    model = fx.fit_sequential(train, mu, (0.0, 2.0))
    _close(_values(model, "movie", "movieId", 0), {1: Q(5, 4), 2: 0, 3: Q(-3, 4), 4: Q(-1, 2)})
    _close(_values(model, "user", "userId", 0), {1: Q(1, 2), 2: Q(-5, 8), 3: Q(-5, 8), 4: 1})
    _close(_values(model, "genres", "genres", 0), {"A|B": Q(1, 16), "B": Q(1, 16), "C": Q(-3, 16)})
    _close(_values(model, "year", "movieYear", 0), {1995: 0, 2000: 0})
    _close(_values(model, "movie", "movieId", 1), {1: Q(5, 8), 2: 0, 3: Q(-3, 8), 4: Q(-1, 4)})
    _close(_values(model, "user", "userId", 1), {1: Q(7, 20), 2: Q(-7, 32), 3: Q(-13, 32), 4: Q(1, 4)})
    _close(_values(model, "genres", "genres", 1), {"A|B": Q(47, 240), "B": Q(-111, 640), "C": Q(-17, 128)})
    _close(_values(model, "year", "movieYear", 1), {1995: Q(73, 1152), 2000: Q(-577, 5760)})


def test_ladder_and_sweep_scores(parts):
    train, validation, _ = parts
    model = fx.fit_sequential(train, 3.5, (0.0,))
    ladder = {r.step: (r.RMSE, r.MAE) for r in ev.model_ladder(validation, model).collect()}
    want = {1: (0.353553, 0.25), 2: (0.901388, 0.75), 3: (0.760345, 0.75), 4: (0.752600, 0.75), 5: (0.752600, 0.75)}
    for step, (rmse, mae) in want.items():
        assert ladder[step][0] == pytest.approx(rmse, abs=1e-6)
        assert ladder[step][1] == pytest.approx(mae, abs=1e-6)
    sweep = {r.lam: r.rmse for r in ev.lambda_sweep(train, validation, 3.5, (2.0, 3.0)).collect()}
    assert sweep[2.0] == pytest.approx(0.367410, abs=1e-6)
    reg = fx.fit_sequential(train, 3.5, (2.0,))
    scored = ev.score(ev.predict(validation, reg), copies="copies").first()
    assert scored.rmse == pytest.approx(0.367410, abs=1e-6) and scored.mae == pytest.approx(0.340885, abs=1e-6)


def test_frozen_and_sequential_refits(parts):
    train, validation, holdout = parts
    frozen = fx.fit_sequential(train, 3.5, (0.0,))
    dev = train.unionByName(validation)
    final = fx.fit_frozen(dev, 3.5, frozen, 2.0)
    s = ev.score(ev.predict(holdout, final), copies="copies").first()
    assert s.rmse == pytest.approx(0.638125, abs=1e-6) and s.mae == pytest.approx(0.631994, abs=1e-6)
    dev_mu, _ = fx.weighted_mean(dev)
    assert dev_mu == pytest.approx(69 / 20)
    seq = fx.fit_sequential(dev, dev_mu, (2.0,))
    s = ev.score(ev.predict(holdout, seq), copies="copies").first()
    assert s.rmse == pytest.approx(0.648432, abs=1e-6) and s.mae == pytest.approx(0.647694, abs=1e-6)


def test_unseen_user_makes_scores_null(parts, spark):
    train, validation, _ = parts
    model = fx.fit_sequential(train, 3.5, (0.0,))
    stranger = spark.createDataFrame([(99, 1, 4.0, "A|B", 1995, 1)],
                                     "userId bigint, movieId bigint, rating double, genres string, movieYear int, copies bigint")
    rows = validation.select(*stranger.columns).unionByName(stranger)
    pred = ev.predict(rows, model)
    assert pred.where("userId = 99").first().prediction is None
    s = ev.score(pred, copies="copies").first()
    assert s.n_unscored == 1 and s.rmse is None and s.mae is None
    ladder = {r.step: r.RMSE for r in ev.model_ladder(rows, model).collect()}
    assert ladder[2] is not None and ladder[3] is None


def test_best_lambda_ignores_nulls_and_prefers_smaller(spark):
    sweep = spark.createDataFrame([(1.0, None), (2.0, 0.5), (3.0, 0.5)], "lam double, rmse double")
    best = ev.best_lambda(sweep).first()
    assert (best.lam, best.rmse) == (2.0, 0.5)
    empty = spark.createDataFrame([(1.0, None)], "lam double, rmse double")
    assert tuple(ev.best_lambda(empty).first()) == (None, None)
