"""Mix the sources of a corpus to target weights by systematic sampling.

A source's target is a share of the corpus in proportion to its weight. Every document of the
source is expected `target / source size` times. With the documents in order of size, these
expectations are added up; a document is emitted once for each whole number that the sum
passes, after one random offset. The emitted words of a source so differ from its target by
about one document at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingkit.llm.scratch import Scratch


def word_count(text: str | Column) -> Column:
    """Runs of characters other than ASCII whitespace; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Targets of sources from `source` and `size` (one row per document).

    The sources, by name with null last, take the weights in turn and split `share` times all
    sizes among them. A target stops at `most` times its source's size; the rest goes to the
    other sources by weight. Returns source, source_size and target.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    totals = totals.withColumn("weight", weight).withColumn("top", most * F.col("source_size"))
    # Sources reach their top in the order of top / weight. `level` is the size per unit of
    # weight if exactly the sources before this one have reached theirs.
    by_top = Window.orderBy(F.col("top") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("top").over(by_top.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_top.rowsBetween(0, Window.unboundedFollowing))
    totals = totals.withColumn("level", (share * F.sum("source_size").over(everything) - full) / rest)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("top"), F.struct(F.col("top") / F.col("weight"), "level"))
    level = F.min(fits).over(everything)["level"]
    target = F.when(level.isNull(), F.col("top")).otherwise(F.least("top", F.col("weight") * level))
    return totals.select("source", "source_size", target.alias("target"))


def plan_mix(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 0,
    id_column: str = "doc_id", source_column: str = "source", size: Column | None = None,
) -> DataFrame:
    """How often to take each document so that the sources reach their targets.

    Returns, per row of `docs`, `row` (a struct of all its columns), size (by default the words
    in `text`), source_size, target and copies. Null text has size 0; a null source is a source
    of its own. The result
    depends on the rows and the seed, not on their order or partitions; rows that agree in id,
    source and size may swap their copies. An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    sized = docs.select(
        F.struct("*").alias("row"), F.col(source_column).alias("source"), (word_count("text") if size is None else size).alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_column).cast("string")).alias("tie"),
    )
    # A range partition holds neighbours in this order. Saved with their places, they can be
    # numbered through from the partitions' counts alone, however large a source is.
    order = [F.col("source").asc_nulls_last(), F.col("size"), F.col("tie")]
    placed = scratch.save(sized.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    runs = placed.groupBy("source", part.alias("part")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    targets = source_targets(placed.select("source", "size"), weights, share, most)
    runs = runs.alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source"))).select("r.*", "source_size", "target")

    same = F.col("p.source").eqNullSafe(F.col("r.source")) & (F.shiftright("p.place", 33) == F.col("r.part"))
    ranked = placed.alias("p").join(runs.alias("r"), same)
    rank = F.col("before") + F.col("place") - F.col("first")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("p.source")), F.lit(1 << 20)) / (1 << 20)
    copies = F.floor(offset + rate * (rank + 1)) - F.floor(offset + rate * rank)
    return ranked.select("row", "size", "source_size", "target", copies.alias("copies"))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each row of `docs`, with its own columns, as often as `plan_mix`
    (which takes the options) says."""
    plan = plan_mix(docs, **options).where("copies > 0")
    return plan.select("row", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies"))).select("row.*")
