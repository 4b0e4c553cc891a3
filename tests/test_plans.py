"""Physical plans of the main jobs: no Python in the tasks, pruned scans, pushed filters,
and no window or exchange that gathers fact rows into one partition."""

import os

import pytest

from ratingkit.plans import jobs
from ratingkit.plans.study import study_for


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", ["enrich_ratings", "three_way_split", "predict_ratings", "tag_stats",
                                  "rating_quality_report", "score_new_ratings", "top_k_recommendations",
                                  "per_user_error", "latest_rating_per_pair"])
def test_no_python_in_tasks(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan, (name, marker)


def test_scans_are_pruned_and_filtered(spark, folder):
    plan = _plan(jobs.latest_rating_per_pair(spark, folder))
    assert "PushedFilters: [IsNotNull(rating)]" in plan
    plan = _plan(jobs.orphan_ratings(spark, folder))
    assert "ReadSchema: struct<movieId:bigint>" in plan


def test_draw_windows_are_partitioned(spark, folder):
    from ratingkit.operators import split as sp

    st = study_for(spark, folder)
    drawn = sp.draw(st.enriched, st.holdout_strata, 0.1, "holdout-1")
    plan = _plan(drawn)
    # The ranking window over rows is partitioned by stratum and hash bucket.
    assert "SinglePartition" not in plan
    assert "hashpartitioning(_stratum" in plan
