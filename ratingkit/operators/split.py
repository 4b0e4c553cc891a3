"""Repeatable, exact-size stratified splits in which every test user and movie is known.

The sample is drawn within rating strata cut at the distinct quartiles of the rating.
Inside a stratum, rows are ordered by the MD5 of 'seed:userId:movieId' (then timestamp,
then rating) and the first ceil(p·n) rows are the test side, with p·n computed in
decimal. Because the order comes from row content only, the draw does not depend on how
the data is partitioned or ordered.

Operators work on compact tables: identical rows carried once with a ``copies`` count
(see ``joins.compact``). The rows of each stratum are counted by hash bucket. All but the bucket
with the cut are drawn or left as a whole where they are; only that one is ranked.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingkit.functions.columns import sample_key

QUANTILES = (0.0, 0.25, 0.5, 0.75, 1.0)

# Hex digits of the sample key that form a ranking bucket: 16**4 buckets per stratum.
BUCKET_HEX_DIGITS = 4


@dataclass(frozen=True)
class Strata:
    """Distinct quartile breaks b1 < ... < bk of a rating column and its row count."""

    breaks: tuple[float, ...]
    n_rows: int

    def stratum(self, rating: F.Column) -> F.Column:
        """Stratum i holds bi < rating <= b(i+1); stratum 1 also holds b1."""
        b = self.breaks
        if len(b) <= 1:
            return F.lit(1)
        expr = None
        for i in range(1, len(b) - 1):
            cond = rating <= F.lit(b[i])
            expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
        last = F.lit(len(b) - 1)
        return last if expr is None else expr.otherwise(last)


def value_counts(df: DataFrame, column: str = "rating", copies: str | None = "copies") -> DataFrame:
    """Rows per distinct value of ``column`` (a partial aggregate: small output)."""
    w = F.col(copies) if copies and copies in df.columns else F.lit(1)
    return df.groupBy(column).agg(F.sum(w).cast("bigint").alias("n"))


def _order_statistics(counts: DataFrame, column: str, ranks: list[int]) -> dict[int, float]:
    """Values at the given 1-based ranks of a column, from its value counts."""
    w = Window.orderBy(column).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("_cum", F.sum("n").over(w)).withColumn("_prev", F.col("_cum") - F.col("n"))
    cond = None
    for r in set(ranks):
        c = (F.col("_prev") < r) & (F.col("_cum") >= r)
        cond = c if cond is None else cond | c
    rows = cum.where(cond).select(column, "_prev", "_cum").collect()
    out = {}
    for r in ranks:
        for v, prev, c in rows:
            if prev < r <= c:
                out[r] = float(v)
    return out


def quartile_strata(df: DataFrame, column: str = "rating", copies: str | None = "copies") -> Strata:
    """The distinct 0, 25, 50, 75 and 100% quantiles of a column, by linear interpolation.

    Quantile q sits at position 1 + q(n - 1) of the sorted values. Only the value counts
    are sorted, so the cost is one partial aggregate over the rows.
    """
    counts = value_counts(df, column, copies).where(F.col(column).isNotNull()).cache()
    try:
        n = counts.agg(F.sum("n")).first()[0] or 0
        if n == 0:
            return Strata((), 0)
        spots = []
        for q in QUANTILES:
            pos = 1 + q * (n - 1)
            lo = math.floor(pos)
            spots.append((lo, math.ceil(pos), pos - lo))
        stats = _order_statistics(counts, column, [r for s in spots for r in s[:2]])
    finally:
        counts.unpersist()
    values = []
    for lo, hi, frac in spots:
        a, b = stats[lo], stats[hi]
        values.append(a + (b - a) * frac if frac else a)
    return Strata(tuple(sorted(set(values))), int(n))


def strata_table(spark: SparkSession, df: DataFrame, strata: Strata, column: str = "rating",
                 copies: str | None = "copies") -> DataFrame:
    """One row per stratum: stratum, lower, upper, n_rows (counts sum to all rows)."""
    b = strata.breaks
    if not b:
        return spark.createDataFrame([], "stratum int, lower double, upper double, n_rows bigint")
    bounds = [(1, b[0], b[0])] if len(b) == 1 else [(i + 1, b[i], b[i + 1]) for i in range(len(b) - 1)]
    bounds_df = spark.createDataFrame(bounds, "stratum int, lower double, upper double")
    counts = (
        value_counts(df, column, copies)
        .where(F.col(column).isNotNull())
        .select(strata.stratum(F.col(column)).alias("stratum"), "n")
        .groupBy("stratum")
        .agg(F.sum("n").alias("n_rows"))
    )
    out = F.broadcast(bounds_df).join(counts, "stratum", "left")
    return out.select("stratum", "lower", "upper", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))


def draw(df: DataFrame, strata: Strata, p: float, seed: str, copies: str = "copies") -> DataFrame:
    """Marks the first ceil(p·n) rows of each stratum, in sample-key order, as drawn.

    Input is a compact table with userId, movieId, rating, timestamp and ``copies``.
    Output has the input columns plus ``drawn``; a row whose copies straddle the cut
    comes out twice, once drawn and once not, with its copies divided between them.
    """
    keyed = df.withColumn("_stratum", strata.stratum(F.col("rating"))).withColumn("_key", sample_key(seed, "userId", "movieId"))
    # Hex digits sort like their numbers.
    bucket = F.substring("_key", 1, BUCKET_HEX_DIGITS)
    # Rows per (stratum, bucket): at most strata x 16**digits rows, a small table.
    per_bucket = keyed.groupBy("_stratum", bucket.alias("_bucket")).agg(F.sum(copies).alias("_bn"))
    w_run = Window.partitionBy("_stratum").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy("_stratum")
    p_dec = F.lit(repr(float(p))).cast("decimal(20,10)")
    ends = per_bucket.select(
        "_stratum", "_bucket", (F.sum("_bn").over(w_run) - F.col("_bn")).alias("_offset"), F.sum("_bn").over(w_run).alias("_end"),
        F.ceil(F.sum("_bn").over(w_all).cast("decimal(30,0)") * p_dec).cast("bigint").alias("_quota"),
    )
    # The first bucket of a stratum that isn't drawn as a whole holds the cut: one row per stratum.
    cuts = ends.where(F.col("_end") > F.col("_quota")).groupBy("_stratum").agg(
        F.min(F.struct("_bucket", "_offset", "_quota")).alias("cut")).select("_stratum", "cut.*").collect()

    def of_cut(name: str, otherwise) -> F.Column:
        found = F.lit(otherwise)
        for cut in cuts:
            found = F.when(F.col("_stratum") == cut["_stratum"], F.lit(cut[name])).otherwise(found)
        return found

    cols = [c for c in df.columns if c != copies]
    past_all = "g"
    at = of_cut("_bucket", past_all)
    uncut = keyed.where(bucket != at).select(*cols, (bucket < at).alias("drawn"), F.col(copies).cast("bigint").alias(copies))
    w_in = (
        Window.partitionBy("_stratum")
        .orderBy("_key", "timestamp", "rating", "userId", "movieId")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = keyed.where(bucket == at).withColumn("_end", of_cut("_offset", 0) + F.sum(copies).over(w_in))
    start = F.col("_end") - F.col(copies)
    n_drawn = F.least(F.greatest(of_cut("_quota", 0) - start, F.lit(0)), F.col(copies))
    parts = F.array(
        F.struct(F.lit(True).alias("drawn"), n_drawn.alias("_c")),
        F.struct(F.lit(False).alias("drawn"), (F.col(copies) - n_drawn).alias("_c")),
    )
    cut = ranked.select(*cols, F.inline(parts)).where(F.col("_c") > 0)
    return uncut.unionByName(cut.select(*cols, "drawn", F.col("_c").cast("bigint").alias(copies)))


def repair_cold_start(drawn: DataFrame, test_side: str, train_side: str = "dev") -> DataFrame:
    """Moves drawn rows whose user or movie has no undrawn row back to the training side.

    One pass: the check looks at undrawn rows only. Adds ``side`` (``test_side`` or
    ``train_side``) and ``reason`` ('user', 'movie' or 'both' for moved rows, else null).
    Key lists are de-duplicated with partial aggregation before the joins, so a hot user
    or movie sends one row per map task; adaptive execution splits hot join partitions.
    """
    undrawn = drawn.where(~F.col("drawn"))
    users = undrawn.groupBy("userId").agg(F.lit(True).alias("_user_ok"))
    movies = undrawn.groupBy("movieId").agg(F.lit(True).alias("_movie_ok"))
    picked = drawn.where(F.col("drawn")).join(users, "userId", "left").join(movies, "movieId", "left")
    u_ok = F.coalesce(F.col("_user_ok"), F.lit(False))
    m_ok = F.coalesce(F.col("_movie_ok"), F.lit(False))
    picked = picked.select(
        *drawn.columns,
        F.when(u_ok & m_ok, F.lit(test_side)).otherwise(F.lit(train_side)).alias("side"),
        F.when(~u_ok & ~m_ok, F.lit("both")).when(~u_ok, F.lit("user")).when(~m_ok, F.lit("movie")).alias("reason"),
    )
    rest = undrawn.select(*drawn.columns, F.lit(train_side).alias("side"), F.lit(None).cast("string").alias("reason"))
    return rest.unionByName(picked)


def split_stage(df: DataFrame, p: float, seed: str, test_side: str, copies: str = "copies") -> DataFrame:
    """One split stage: strata from ``df``'s own ratings, exact draw, cold-start repair."""
    strata = quartile_strata(df, "rating", copies)
    return repair_cold_start(draw(df, strata, p, seed, copies), test_side)


def dev_rows(stage: DataFrame, columns: list[str], copies: str = "copies") -> DataFrame:
    """The training side of a stage.

    It stays compact without being grouped again. Only a record at the cut is in a stage twice, and
    its drawn copies aren't moved back, as the undrawn ones make its user and movie known.
    """
    return stage.where(F.col("side") == "dev").select(*columns, copies)


def approx_quartiles(df: DataFrame, column: str = "rating", rank_error: float = 0.001) -> DataFrame:
    """Approximate 0, 25, 50, 75 and 100% quantiles: q, value.

    Inner quantiles come from Spark's mergeable quantile sketch with ten times the
    accuracy the stated rank error needs, so each value is an input value whose rank lies
    within ``rank_error``·n of q·n; the extremes are the exact minimum and maximum.
    """
    accuracy = int(math.ceil(10 / rank_error))
    v = F.col(column)
    row = df.where(v.isNotNull()).agg(
        F.min(v).alias("lo"), F.max(v).alias("hi"),
        F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("mid"),
    )
    return row.select(F.inline(F.array(
        F.struct(F.lit(0.0).alias("q"), F.col("lo").cast("double").alias("value")),
        F.struct(F.lit(0.25).alias("q"), F.col("mid")[0].cast("double").alias("value")),
        F.struct(F.lit(0.5).alias("q"), F.col("mid")[1].cast("double").alias("value")),
        F.struct(F.lit(0.75).alias("q"), F.col("mid")[2].cast("double").alias("value")),
        F.struct(F.lit(1.0).alias("q"), F.col("hi").cast("double").alias("value")),
    )))


def coverage_violations(source: DataFrame, labelled: DataFrame, columns: list[str] | None = None,
                        copies: str = "copies") -> DataFrame:
    """Counts of rows breaking the split laws, one row per check.

    Test-side rows whose user or movie is unseen on the sides it must be known from, and
    rows of the source and of the labelled table without a counterpart (as multisets).
    """
    cols = columns or [c for c in source.columns if c != copies]
    c = F.col(copies)

    def unseen(test: str, known: list[str], key: str) -> DataFrame:
        keys = labelled.where(F.col("split").isin(*known)).groupBy(key).agg(F.lit(1).alias("_k"))
        rows = labelled.where(F.col("split") == test).join(keys, key, "left_anti")
        return rows.agg(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias("violations"))

    checks = [
        ("validation_user_unseen", unseen("validation", ["train"], "userId")),
        ("validation_movie_unseen", unseen("validation", ["train"], "movieId")),
        ("holdout_user_unseen", unseen("holdout", ["train", "validation"], "userId")),
        ("holdout_movie_unseen", unseen("holdout", ["train", "validation"], "movieId")),
    ]
    signed = source.select(*cols, c.alias("_d")).unionByName(labelled.select(*cols, (-c).alias("_d")))
    diff = signed.groupBy(*cols).agg(F.sum("_d").alias("_d"))
    checks.append(("rows_changed", diff.agg(F.coalesce(F.sum(F.abs("_d")), F.lit(0)).cast("bigint").alias("violations"))))
    out = None
    for name, df in checks:
        part = df.select(F.lit(name).alias("check"), "violations")
        out = part if out is None else out.unionByName(part)
    return out
