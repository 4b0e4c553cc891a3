"""Features from earlier ratings, movies listed twice, and segments of users, on small tables."""

import itertools

import numpy as np
import pytest

from ratingkit.operators import  variants

RATING = "userId long, movieId long, rating double, timestamp long, genres string, movieYear int, copies long"


def test_a_rating_is_in_no_effect_of_its_own_row(spark):
    columns = "userId long, movieId long, rating double, genres string, movieYear int, rating_date date, copies long"

    def features(changed):
        rows = [(u, m, 5.0 if (u, m) == changed else float(1 + (u + m) % 4), "A" if m % 2 else None, 1990 + m % 3, None, 1) for u in range(4) for m in range(4)]
        found = variants.out_of_fold_features(spark.createDataFrame(rows, columns), 3.0, lambda name: lambda df, part: df, folds=2)
        return {(r.userId, r.movieId): [r[f] for f in variants.FEATURES] for r in found.collect()}

    before, after = features(None), features((1, 2))
    assert len(before) == 16
    assert before[1, 2] == after[1, 2]
    assert before != after
