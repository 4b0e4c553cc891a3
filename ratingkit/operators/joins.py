"""Join and multiplicity helpers shared by the operators.

Broadcasts happen only behind a row-count bound that the caller proves (a materialized
table's recorded count, or a table built from a fixed small grid). Otherwise the join is
left to Spark, where adaptive execution turns it into a broadcast when the runtime size
allows and splits skewed partitions of a shuffle join when one key is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup table, in rows, that is broadcast to every executor on a proven count.
BROADCAST_MAX_ROWS = 2_000_000

# Identical rows are carried once with a count of copies. A row with more copies than this
# is expanded in chunks that are spread over tasks first, so no task emits a hot group.
EXPANSION_CHUNK = 100_000


def maybe_broadcast(df: DataFrame, rows: int | None, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Marks ``df`` for broadcast when its proven row count is within the bound."""
    if rows is not None and rows <= max_rows:
        return F.broadcast(df)
    return df


def broadcast_if_within(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcasts ``df`` after checking that it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it is cheap on a written table.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Joins on ``keys`` with null equal to null, keeping one copy of each key column."""
    renamed = right
    cond: Column | None = None
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    return out.drop(*[f"_r_{k}" for k in keys])


def compact(df: DataFrame, columns: list[str], copies: str = "copies") -> DataFrame:
    """Collapses identical rows into one row with a count of copies.

    The aggregation is partial before its shuffle, so a group of copies holding a large
    share of all rows becomes one row per map task before it moves anywhere.
    """
    if copies in df.columns:
        return df.groupBy(*columns).agg(F.sum(copies).cast("bigint").alias(copies))
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(copies))


def expand(df: DataFrame, copies: str = "copies", max_copies: int | None = None) -> DataFrame:
    """Turns a compact table back into one row per copy.

    ``max_copies`` is the largest count in the table when known. Rows with up to
    ``EXPANSION_CHUNK`` copies are expanded in place; larger ones are first cut into
    chunk rows, which are redistributed round-robin before the final expansion.
    """
    cols = [c for c in df.columns if c != copies]
    if max_copies is not None and max_copies <= EXPANSION_CHUNK:
        return df.select(*cols, F.explode(F.array_repeat(F.lit(0), F.col(copies).cast("int"))).alias("_c")).drop("_c")
    chunk = F.lit(EXPANSION_CHUNK)
    n_chunks = ((F.col(copies) + chunk - 1) / chunk).cast("long")
    chunked = df.select(
        *cols,
        F.col(copies),
        F.explode(F.sequence(F.lit(0).cast("long"), n_chunks - 1)).alias("_chunk"),
    )
    size = F.least(chunk, F.col(copies) - F.col("_chunk") * chunk).cast("int")
    hot = F.col(copies) > chunk
    small = chunked.where(~hot)
    big = chunked.where(hot).repartition("_chunk", *cols[:2]) if cols else chunked.where(hot)
    parts = small.unionByName(big)
    return parts.select(*cols, F.explode(F.array_repeat(F.lit(0), size)).alias("_c")).drop("_c")
