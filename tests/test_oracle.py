"""Jobs against their plain-SQL statements, run in DuckDB over the same tables.

Runs on the smallest scale and on the copy of the tables with nulls, repeated rows and
repeated keys.
"""

import decimal
import math
import os

import duckdb
import pytest

from ratingkit.plans import jobs
from ratingkit.plans.reference_sql import ORACLES, category_error_bars_sql

TABLES = ("movie_ratings", "movie_catalog", "rating_lines", "catalog_lines")


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return str(v)


def _rows(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=lambda r: tuple((x is None, str(x)) for x in r))


def _same(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_error_bars_of_common_genres(spark, folder):
    bars = jobs.category_error_bars(spark, folder, min_count=40)
    ref = _duck(folder).sql(category_error_bars_sql(40))
    columns = list(ref.columns)
    mine = [[_norm(v) for v in r] for r in bars.select(*columns).collect()]
    theirs = [[_norm(v) for v in r] for r in ref.fetchall()]
    assert len(mine) > 1
    for a, b in zip(_rows(mine), _rows(theirs), strict=True):
        assert all(_same(x, y) for x, y in zip(a, b)), (a, b)
    # Positions follow the means.
    by_position = sorted(mine, key=lambda r: r[columns.index("position")])
    means = [r[columns.index("avg")] for r in by_position]
    assert means == sorted(means)


def test_comparison_lists_the_scores_of_all_models(spark, folder):
    con = _duck(folder)
    ladder = con.sql(f"SELECT RMSE FROM ({ORACLES['model_ladder']}) ORDER BY step").fetchall()
    expected = [r[0] for r in ladder] + [con.sql(ORACLES["best_lambda"]).fetchall()[0][1], con.sql(ORACLES["holdout_score"]).fetchall()[0][1]]
    rows = jobs.model_comparison(spark, folder).orderBy("step").collect()
    assert [r.step for r in rows] == list(range(1, 8))
    for row, rmse in zip(rows, expected):
        assert _same(row.RMSE, rmse)
        assert _same(row.Diff_from_goal, 0.8649 - rmse)
