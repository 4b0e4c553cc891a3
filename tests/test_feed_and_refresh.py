"""Jobs that run again and again on a growing feed."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from ratingkit.plans import jobs, published, store, streams
from ratingkit.plans.study import RatingStudy, study_for


@pytest.fixture
def folder(spark, data_root, workdir):
    """The smallest tables, with the drop lines as a folder that more files can be added to."""
    for name in ("movie_ratings", "movie_catalog", "catalog_lines"):
        shutil.copy(os.path.join(data_root, "sf0.001", f"{name}.parquet"), workdir)
    return workdir


def test_later_drops_are_scored_without_a_fit(spark, data_root, folder, monkeypatch):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.001", "rating_lines.parquet"))
    early = F.col("drop_file") < "ratings-20081120.dat"
    target = os.path.join(folder, "rating_lines.parquet")
    lines.where(early).coalesce(1).write.parquet(target)
    first = {r.drop_file: r for r in streams.daily_feed_run(spark, folder).collect()}

    def no_fit(*_, **__):
        raise AssertionError("a model was fitted")

    for name in ("fit_sequential", "fit_frozen"):
        monkeypatch.setattr(f"ratingkit.operators.effects.{name}", no_fit)
    lines.where(~early).coalesce(1).write.mode("append").parquet(target)
    # As a new application would, with nothing kept in memory.
    monkeypatch.setattr("ratingkit.plans.study._STUDIES", {})
    monkeypatch.setattr(RatingStudy, "_load_or_fit", lambda self, prefix, fit: _stored(self, prefix))
    grown = {r.drop_file: r for r in streams.daily_feed_run(spark, folder).collect()}
    assert len(grown) == lines.select("drop_file").distinct().count() > len(first)
    assert {name: grown[name] for name in first} == first
    monkeypatch.undo()

    whole = {r.drop_file: r for r in streams.daily_feed_run(spark, os.path.join(data_root, "sf0.001")).collect()}
    for name, row in whole.items():
        assert tuple(grown[name])[:6] == tuple(row)[:6]
        assert grown[name].rmse == pytest.approx(row.rmse)
    added = sum(r.n_added for r in grown.values())
    assert streams.extended_history(spark, folder).count() == spark.read.parquet(os.path.join(folder, "movie_ratings.parquet")).count() + added


def _stored(study, prefix):
    from ratingkit.operators.effects import EFFECTS, EffectModel

    return EffectModel(study.mu, (0.0,), {name: store.read_table(study.spark, study.path(f"{prefix}_{name}")) for name, _, _ in EFFECTS})


def test_refresh_keeps_the_better_model_and_a_stop_leaves_the_old_one(spark, data_root, monkeypatch):
    path = os.path.join(data_root, "sf0.001")
    rows = {r.model: r for r in jobs.model_refresh_run(spark, path).collect()}
    assert rows["current"].lam == study_for(spark, path).best_lam
    assert rows["current"].n_rows == rows["refreshed"].n_rows > 0
    better = "refreshed" if rows["refreshed"].rmse < rows["current"].rmse else "current"
    assert [name for name, r in rows.items() if r.kept] == [better]
    kept = jobs.model_in_use(spark, path)
    assert kept.lams == (rows[better].lam,)
    assert kept.tables["movie"].count() > 0

    def stop(*_):
        raise RuntimeError("stopped")

    root = jobs._published(spark, path, "model")
    with pytest.raises(RuntimeError):
        published.publish(spark, root, {"other": 1}, lambda folder: (store.write_table(spark.range(1), folder + "/movie"), stop()))
    assert jobs.model_in_use(spark, path).mu == kept.mu


def test_later_jobs_read_the_updated_catalog(spark, folder):
    before = jobs.catalog_in_use(spark, folder)
    updated = jobs.apply_catalog_update(spark, folder)
    now = jobs.catalog_in_use(spark, folder)
    assert before.count() < now.count() == updated.count()
    assert sorted(map(str, now.collect())) == sorted(map(str, updated.drop("source").collect()))


def test_timestamps_that_no_date_stands_for(spark):
    # Made-up timestamps in seconds, milliseconds and microseconds.
    from ratingkit.functions.columns import date_of_day, utc_date

    rows = spark.createDataFrame([(86400 * 366,), (1_200_000_000_000_000_000,)], "t long")
    assert [str(r[0]) for r in rows.select(utc_date("t").cast("string")).collect()] == ["1971-01-02", "None"]
    days = spark.createDataFrame([(2_932_896,), (2_932_897,), (2**40,)], "d long")
    assert [str(r[0]) for r in days.select(date_of_day("d")).collect()] == ["9999-12-31", "None", "None"]
