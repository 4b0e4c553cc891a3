import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingkit.operators import split as sp
from ratingkit.operators.joins import compact, expand
from ratingkit.streaming import drops as dr

RECORD = "userId bigint, movieId bigint, rating double, timestamp bigint"


def _records(spark, rows):
    return compact(spark.createDataFrame(rows, RECORD), ["userId", "movieId", "rating", "timestamp"])


def test_draw_takes_exact_decimal_quota(spark):
    rows = [(u, u % 7, 3.0, u) for u in range(100)]
    df = _records(spark, rows)
    strata = sp.quartile_strata(df)
    assert strata.breaks == (3.0,)
    drawn = sp.draw(df, strata, 0.07, "s")
    assert drawn.where("drawn").agg(F.sum("copies")).first()[0] == 7


def test_draw_independent_of_partitioning_and_splits_copies(spark):
    rows = [(u, m, float(1 + (u * m) % 5), u * 10 + m) for u in range(40) for m in range(6)]
    rows += [(3, 2, 4.0, 999)] * 25  # a group of identical rows
    a = sp.draw(_records(spark, rows), sp.quartile_strata(_records(spark, rows)), 0.3, "seed-x")
    shuffled = spark.createDataFrame(list(reversed(rows)), RECORD).repartition(7)
    b_in = compact(shuffled, ["userId", "movieId", "rating", "timestamp"])
    b = sp.draw(b_in, sp.quartile_strata(b_in), 0.3, "seed-x")

    def multiset(df):
        return sorted(tuple(r) for r in df.select("userId", "movieId", "rating", "timestamp", "drawn", "copies").collect())

    assert multiset(a) == multiset(b)
    total = a.agg(F.sum("copies")).first()[0]
    assert total == len(rows)
    per = {}
    for r in a.collect():
        per.setdefault(r.drawn, 0)
        per[r.drawn] += r.copies
    strata = sp.quartile_strata(_records(spark, rows))
    assert strata.n_rows == len(rows)


def test_cold_start_repair_moves_unknown_users_back(spark):
    # User 9 has a single rating: if drawn it must move back; no row is lost.
    rows = [(u, m, 4.0, u + m, True if u == 9 else (m == 0)) for u in range(10) for m in range(3) if not (u == 9 and m)]
    df = spark.createDataFrame(rows, RECORD + ", drawn boolean").withColumn("copies", F.lit(1).cast("bigint"))
    out = sp.repair_cold_start(df, "holdout")
    assert out.agg(F.sum("copies")).first()[0] == len(rows)
    moved = {(r.userId, r.movieId): r.reason for r in out.where("drawn and side = 'dev'").collect()}
    assert moved[(9, 0)] == "both"
    kept = out.where("side = 'holdout'")
    known_u = {r.userId for r in out.where("not drawn").collect()}
    known_m = {r.movieId for r in out.where("not drawn").collect()}
    assert all(r.userId in known_u and r.movieId in known_m for r in kept.collect())


def test_expand_restores_rows_for_hot_copies(spark):
    df = spark.createDataFrame([(1, 250_000), (2, 3)], "k bigint, copies bigint")
    rows = expand(df, "copies", None)
    assert rows.count() == 250_003
    assert rows.where("k = 1").count() == 250_000


def test_drop_stream_restart_matches_batch(spark):
    # Made-up drop files: a resent line, a late line, an invalid line.
    root = tempfile.mkdtemp(prefix="drops-")
    src = os.path.join(root, "in")
    day = 86400
    f1 = [(1, "ratings-20081001.dat", f"1::10::4::{14153 * day + 5}"), (2, "ratings-20081001.dat", "bad line"),
          (3, "ratings-20081001.dat", f"2::10::3.5::{14153 * day + 9}")]
    f2 = [(4, "ratings-20081002.dat", f"1::10::4::{14153 * day + 5}"), (5, "ratings-20081002.dat", f"3::11::5::{14100 * day}")]
    spark.createDataFrame(f1, "line_id bigint, drop_file string, line string").coalesce(1).write.parquet(os.path.join(src, "a"))
    feed = dr.DropFeed(os.path.join(root, "out"))
    dr.run_feed(spark, os.path.join(src, "a"), feed)
    first = sorted(tuple(r) for r in dr.kept_ratings(spark, feed).collect())
    dr.run_feed(spark, os.path.join(src, "a"), feed)
    assert sorted(tuple(r) for r in dr.kept_ratings(spark, feed).collect()) == first
    spark.createDataFrame(f2, "line_id bigint, drop_file string, line string").coalesce(1).write.mode("append").parquet(
        os.path.join(src, "a"))
    dr.run_feed(spark, os.path.join(src, "a"), feed)
    kept = sorted(r.line_id for r in dr.kept_ratings(spark, feed).collect())
    assert kept == [1, 3, 5]
    assert [r.line_id for r in dr.quarantine(spark, feed).collect()] == [2]
    audit = {r.drop_file: tuple(r)[1:] for r in dr.late_line_audit(spark, feed).collect()}
    assert audit["ratings-20081001.dat"] == (3, 2, 0, 0, 0)
    assert audit["ratings-20081002.dat"][:4] == (2, 2, 1, 1)
    daily = {r.rating_date.isoformat(): (r.n_rows, r.mean_rating) for r in dr.daily_means(spark, feed).collect()}
    assert daily == {"2008-10-01": (2, 3.75)}
    assert {r.drop_file: r.n_late for r in dr.late_counts(spark, feed).collect()} == {"ratings-20081002.dat": 1}
