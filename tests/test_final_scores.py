"""Score intervals, drift by day, the written split sides and the ensemble."""

import os
from collections import defaultdict

import pytest

from ratingkit.operators import evaluation as ev
from ratingkit.plans import jobs
from ratingkit.plans.study import study_for

SCORED = "userId long, timestamp long, rating double, prediction double, copies long"


def test_score_interval_matches_its_definition(spark):
    rows = [(1, 0, 4.0, 3.5, 2), (1, 0, 2.0, 3.0, 1), (2, 0, 5.0, 4.0, 1), (3, 0, 3.0, 3.25, 4)]
    got = ev.score_interval(spark.createDataFrame(rows, SCORED), goal=0.5).first()
    errors = [(u, (r - p) ** 2) for u, _, r, p, c in rows for _ in range(c)]
    n, mse = len(errors), sum(e for _, e in errors) / len(errors)
    d = defaultdict(float)
    for u, e in errors:
        d[u] += e - mse
    se = (3 / 2 * sum(v * v for v in d.values())) ** 0.5 / n
    assert (got.n_rows, got.n_users, got.verdict) == (8, 3, "open")
    assert got.rmse == pytest.approx(mse**0.5)
    assert got.lower == pytest.approx(max(0, mse - 2 * se) ** 0.5)
    assert got.upper == pytest.approx((mse + 2 * se) ** 0.5)


def test_score_interval_without_an_answer(spark):
    one_user = ev.score_interval(spark.createDataFrame([(1, 0, 4.0, 3.0, 1)], SCORED), 0.5).first()
    assert tuple(one_user) == (1, 1, 1.0, None, None, None)
    unscored = ev.score_interval(spark.createDataFrame([(1, 0, 4.0, None, 1), (2, 0, 4.0, 3.0, 1)], SCORED), 0.5).first()
    assert tuple(unscored) == (2, 2, None, None, None, None)
    assert tuple(ev.score_interval(spark.createDataFrame([], SCORED), 0.5).first()) == (0, 0, None, None, None, None)


def test_residuals_by_day(spark):
    late = 1_230_000_000_000
    rows = [(1, 86399, 4.0, 3.0, 1), (2, 0, 2.0, 3.5, 3), (3, 86400, 4.0, None, 2), (4, late, 4.0, 4.5, 1)]
    got = [tuple(r) for r in ev.residuals_by_day(spark.createDataFrame(rows, SCORED)).selectExpr(
        "rating_day", "cast(rating_date as string)", "n_rows", "n_scored", "mean_residual").orderBy("rating_day").collect()]
    assert got == [(0, "1970-01-01", 4, 4, -0.875), (1, "1970-01-02", 2, 0, None), (late // 86400, None, 1, 1, -0.5)]


def test_recommendations_match_a_full_ranking(spark, data_root):
    folder = os.path.join(data_root, "odd")
    st = study_for(spark, folder)
    model = st.final_effects
    scores = {r.movieId: r.b_m + r.b_g + r.b_y for r in jobs._movie_part(st, st.catalog()).collect()}
    order = sorted(scores, key=lambda m: (-scores[m], m))
    rated = defaultdict(set)
    for r in st.dev.select("userId", "movieId").distinct().collect():
        rated[r.userId].add(r.movieId)
    expected = {}
    for r in model.tables["user"].collect():
        left = [m for m in order if m not in rated[r.userId]][:10]
        expected |= {(r.userId, k): (m, model.mu + r.v0 + scores[m]) for k, m in enumerate(left, 1)}
    got = {(r.userId, r.rank): (r.movieId, r.score) for r in jobs.top_k_recommendations(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for key, (movie, score) in expected.items():
        assert got[key] == (movie, pytest.approx(score, abs=1e-9))
