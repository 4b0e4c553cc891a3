"""Stages that follow their tables, drop files in any order, and edge cases of small inputs."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ratingkit.functions.columns import has_clean_year_suffix, parse_bigint
from ratingkit.plans import store, streams
from ratingkit.plans.study import study_for
from ratingkit.sources.text import clean_line
from ratingkit.streaming import drops

LINES = "line_id bigint, drop_file string, line string"


def write_inputs(spark, folder, ratings):
    rows = [(u, m, float(r), 1_000_000_000 + u) for u, m, r in ratings]
    spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long").write.mode("overwrite").parquet(f"{folder}/movie_ratings.parquet")
    spark.createDataFrame([(1, "A (1990)", "Drama")], "movieId long, title string, genres string").write.mode("overwrite").parquet(f"{folder}/movie_catalog.parquet")


def test_changed_table_gives_a_new_study(spark, workdir):
    write_inputs(spark, workdir, [(1, 1, 4), (2, 1, 3)])
    first = study_for(spark, workdir)
    assert first.enriched.count() == 2 and study_for(spark, workdir) is first
    write_inputs(spark, workdir, [(1, 1, 4), (2, 1, 3), (3, 1, 5)])
    assert study_for(spark, workdir).enriched.count() == 3


def test_json_documents(spark, workdir):
    assert store.read_json(spark, f"{workdir}/a/b.json") is None
    store.write_json(spark, f"{workdir}/a/b.json", {"é": [1.5, None]})
    assert store.read_json(spark, f"{workdir}/a/b.json") == {"é": [1.5, None]}


@pytest.mark.parametrize("files_per_batch", [1, 10])
def test_drops_in_reverse_order(spark, workdir, monkeypatch, files_per_batch):
    monkeypatch.setattr(drops, "FILES_PER_BATCH", files_per_batch)
    # Made-up lines: the later file, which resends a line, is delivered first.
    for name, line_id in (("ratings-20081002.dat", 4), ("ratings-20081001.dat", 1)):
        spark.createDataFrame([(line_id, name, "1::10::4::1222819200")], LINES).coalesce(1).write.mode("append").parquet(f"{workdir}/rating_lines.parquet")
    assert [r.line_id for r in streams.stream_ingest_rating_drops(spark, workdir).collect()] == [1]
    audit = {r.drop_file: r.n_resent for r in streams.stream_late_line_audit(spark, workdir).collect()}
    assert audit == {"ratings-20081001.dat": 0, "ratings-20081002.dat": 1}


def test_streams_follow_replaced_tables(spark, workdir):
    folder = f"{workdir}/a +b%20é"
    count = lambda: {r.movieId: r.n_rows for r in streams.stream_movie_running_stats(spark, folder).collect()}
    write_inputs(spark, folder, [(1, 1, 4), (2, 1, 3)])
    assert count() == {1: 2}
    spark.read.parquet(f"{folder}/movie_ratings.parquet").limit(1).write.mode("append").parquet(f"{folder}/movie_ratings.parquet")
    progress = streams._root(spark, folder, "movie_stats", "movie_ratings")
    assert count() == {1: 3} and streams._root(spark, folder, "movie_stats", "movie_ratings") == progress
    write_inputs(spark, folder, [(1, 1, 4), (2, 2, 3)])
    assert count() == {1: 1, 2: 1}

    for line_id in (1, 2):
        line = pa.table({"line_id": [line_id], "drop_file": ["ratings-20081001.dat"], "line": [f"{line_id}::10::4::1222819200"]})
        pq.write_table(line, f"{folder}/rating_lines.parquet")
        assert [r.line_id for r in streams.stream_ingest_rating_drops(spark, folder).collect()] == [line_id]


def test_old_files_that_are_added_late(spark, workdir):
    (Path(workdir) / "rating_lines.parquet").mkdir()
    (Path(workdir) / "movie_ratings.parquet").mkdir()
    for k, changed in enumerate((1_700_000_000, 1_600_000_000), 1):
        line = {"line_id": [k], "drop_file": ["ratings-20081001.dat"], "line": [f"{k}::10::4::1222819200"]}
        rating = {"userId": [k], "movieId": [10], "rating": [4.0], "timestamp": [1222819200]}
        for name, row in (("rating_lines", line), ("movie_ratings", rating)):
            pq.write_table(pa.table(row), path := f"{workdir}/{name}.parquet/{k}.parquet")
            os.utime(path, (changed, changed))
        assert streams.stream_ingest_rating_drops(spark, workdir).count() == k
        assert [r.n_rows for r in streams.stream_movie_running_stats(spark, workdir).collect()] == [k]


def test_only_the_very_end_counts(spark):
    row = spark.range(1).select(
        has_clean_year_suffix(F.lit("A (1995)\n")), parse_bigint(F.lit("4\n")), clean_line(F.lit("a\r\r")), clean_line(F.lit("a\r\n"))
    ).first()
    assert tuple(row) == (False, None, "a\r", "a\r\n")
