import random

from pyspark.sql import functions as F

from ratingkit.llm import hard_negatives

NAN = float("nan")


def expected(rows, every):
    scored = lambda a: sorted((-sum(x * y for x, y in zip(a[2], b[2])), b[0], b[1]) for b in rows if b[0] != a[0])
    for a in rows:
        if a[0] % every == 0:
            found = scored(a)
            for p, positive, _ in [f for f in found if f[2] == a[1]][:5]:
                near = [f for f in found if f[2] != a[1] and 30 * -p <= 100 * -f[0] <= 90 * -p]
                yield from ((a[0], positive, k + 1, n[1], -p, -n[0]) for k, n in enumerate(near[:10]))


def test_equal_to_comparing_all_rows(spark, monkeypatch):
    # Small groups and blocks, so that there are many of both.
    monkeypatch.setattr(hard_negatives, "GROUP", 7)
    monkeypatch.setattr(hard_negatives, "BLOCK", 64)
    chance = random.Random(5)
    centres = [[chance.uniform(-1, 1) for _ in range(6)] for _ in range(5)]
    rows = []
    for k in range(400):
        c = chance.randrange(5)
        # Few distinct values, for ties.
        rows.append((k, c if chance.random() < 0.7 else chance.randrange(5), [round(x + chance.uniform(-0.3, 0.3), 1) for x in centres[c]], "x"))
    bad = [(1000, None, [0.5] * 6, "x"), (1010, 1, None, "x"), (1020, 1, [0.5] * 5 + [None], "x"), (1030, 1, [0.5] * 5 + [NAN], "x"), (1040, 1, [1e300] * 6, "x")]
    table = spark.createDataFrame(rows + bad, "vec_id long, label int, embedding array<double>, rank string")
    found = hard_negatives.mine(table, F.col("vec_id") % 10 == 0, scale=100)
    whole = [(k, label, [int((x * 100) // 1) for x in v]) for k, label, v, _ in rows]
    assert sorted(map(tuple, found.collect())) == sorted(expected(whole, 10))


def test_no_anchors_and_no_rows(spark):
    table = spark.createDataFrame([(1, 1, [1.0])], "vec_id long, label int, embedding array<double>")
    assert hard_negatives.mine(table, F.lit(False)).count() == 0
    assert hard_negatives.mine(table.limit(0), F.lit(True)).count() == 0
