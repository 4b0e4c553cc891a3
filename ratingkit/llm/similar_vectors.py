"""Vectors within an angle of each other, by an epsilon grid order join.

1. Vectors are scaled to length 1, where a least cosine is a largest distance, epsilon. Equal
   ones count as one vector with copies.
2. A grid of cells as wide as epsilon lies on the leading principal axes. Sorted by cell, the
   vectors form one sequence, cut into blocks.
3. Intervals of the sequence are joined with each other from coarse to fine. Two intervals
   whose boxes on the leading axes are farther apart than epsilon are skipped with all blocks
   in them; what remains are pairs of blocks.
4. Each pair of blocks is compared in one task, which returns the number of links of each
   vector and as many links as connect the same vectors.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingkit.llm.arrow import map_rows, map_stream
from ratingkit.llm.components import connected_components
from ratingkit.llm.scratch import Scratch

#: Leading principal axes that carry the grid.
AXES = 4
#: Vectors in a block, and blocks or intervals in an interval of the next level.
BLOCK, FAN = 4096, 8
#: Rows of a block compared at once.
STRIP = 256


def unit_vector(values: list | None) -> np.ndarray | None:
    """The vector at length 1; None for null, zero or a component that is null or not finite."""
    if not values or None in values:
        return None
    v = np.array(values, np.float64)
    largest = np.abs(v).max()
    if not np.isfinite(largest) or largest == 0:
        return None
    v /= largest
    return v / np.sqrt(v @ v) + 0.0


def similar_vectors(vectors: DataFrame, cosine: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is `cosine` or more (in double precision) and group them.

    Returns one row per row of `vectors`: the id, `n_links` (other rows linked directly),
    `component_id` (smallest id reachable by links) and `kept` (true for the row with that id).
    Vectors that are null, zero or hold a null or non-finite component link with nothing, as do
    vectors of different lengths with each other. A row with a null id has its links, but
    names no component. Other columns are ignored.
    """
    scratch = Scratch(vectors.sparkSession, "similar-vectors")
    id_type = vectors.schema[id_column].dataType.simpleString()

    def scale(id_, values):
        unit = unit_vector(values)
        data = None if unit is None else unit.tobytes()
        yield id_, data and hashlib.blake2b(data, digest_size=16).digest(), data

    rows = scratch.save(map_rows(vectors.select(id_column, vector_column), f"id {id_type}, key binary, unit binary", scale))
    distinct = rows.where("key is not null").groupBy("key").agg(F.count("*").alias("copies"), F.first("unit").alias("unit"))
    groups = []
    for (size,) in distinct.select(F.length("unit")).distinct().collect():
        own = scratch.save(distinct.where(F.length("unit") == size))
        groups.append(_join(own, size // 8, cosine, scratch))
    empty = vectors.sparkSession.createDataFrame([], "key binary, n_links bigint, component binary")
    found = rows.join(reduce(DataFrame.unionByName, groups, empty), "key", "left")
    found = scratch.save(found.select("id", "n_links", "component"))
    smallest = found.where("component is not null").groupBy("component").agg(F.min("id").alias("smallest"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("smallest", "id"))
    return found.join(smallest, "component", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def _join(distinct: DataFrame, size: int, cosine: float, scratch: Scratch) -> DataFrame:
    """key, n_links and component (the smallest key) of distinct unit vectors of one length."""
    epsilon = (2 - 2 * cosine) ** 0.5 + 1e-9
    axes = principal_axes(distinct, size)
    names = [f"x{k}" for k in range(axes.shape[1])]

    def project(key, copies, unit):
        yield key, copies, unit, *map(float, np.frombuffer(unit) @ axes)

    schema = "key binary, copies bigint, unit binary, " + ", ".join(f"{x} double" for x in names)
    cells = [F.floor(F.col(x) / epsilon) for x in names]
    projected = map_rows(distinct, schema, project)
    ordered = projected.repartitionByRange(*cells, "key").sortWithinPartitions(*cells, "key")
    placed = scratch.save(ordered.withColumn("place", F.monotonically_increasing_id()))
    placed = placed.withColumn("start", F.floor(F.col("place") / BLOCK) * BLOCK)

    box = [f(x).alias(f"{side}_{x}") for x in names for side, f in (("low", F.min), ("high", F.max))]
    blocks = placed.groupBy("start").agg(*box).withColumn("node", F.row_number().over(Window.orderBy("start")) - 1)
    blocks = scratch.save(blocks)
    pairs = near_blocks(blocks, names, epsilon, scratch)

    members = placed.join(blocks.select("start", F.col("node").alias("block")), "start").select("block", "key", "copies", "unit")
    sides = pairs.select("i", "j", F.explode(F.array_distinct(F.array("i", "j"))).alias("block"))
    both = sides.join(members, "block").repartition("i", "j").sortWithinPartitions("i", "j", "block")
    select = both.select("i", "j", "block", "key", "copies", "unit")
    compared = scratch.save(map_stream(select, "a binary, b binary, n bigint", lambda rows: _compare(rows, cosine)))
    counts = compared.where("b is null").groupBy(F.col("a").alias("key")).agg(F.sum("n").alias("n_links"))
    labels = connected_components(compared.where("b is not null").select("a", "b"), scratch).withColumnRenamed("node", "key")
    return counts.join(labels, "key", "left").select("key", "n_links", F.coalesce("component", "key").alias("component"))


def principal_axes(distinct: DataFrame, size: int) -> np.ndarray:
    """The leading eigenvectors of the second moments of all vectors, one per column."""

    def moments(rows):
        total = np.zeros((size, size))
        for (unit,) in rows:
            v = np.frombuffer(unit)
            total += np.outer(v, v)
        yield from ((k, float(x)) for k, x in enumerate(total.ravel()))

    summed = map_stream(distinct.select("unit"), "place int, value double", moments).groupBy("place").agg(F.sum("value"))
    matrix = np.zeros(size * size)
    for place, value in summed.collect():
        matrix[place] = value
    return np.linalg.eigh(matrix.reshape(size, size))[1][:, ::-1][:, :AXES]


def near_blocks(blocks: DataFrame, axes: list[str], epsilon: float, scratch: Scratch) -> DataFrame:
    """Pairs (i <= j) of blocks whose boxes are at most `epsilon` apart."""
    levels = [blocks.drop("start")]
    while levels[-1].count() > 1:
        wide = [f(f"{side}_{x}").alias(f"{side}_{x}") for x in axes for side, f in (("low", F.min), ("high", F.max))]
        levels.append(scratch.save(levels[-1].groupBy(F.floor(F.col("node") / FAN).alias("node")).agg(*wide)))
    pairs = levels.pop().select(F.col("node").alias("i"), F.col("node").alias("j"))
    for level in reversed(levels):
        side = lambda s, level=level: level.select(*[F.col(c).alias(f"{s}_{c}") for c in level.columns], F.floor(F.col("node") / FAN).alias(s))
        gaps = [F.greatest(F.col(f"i_low_{x}") - F.col(f"j_high_{x}"), F.col(f"j_low_{x}") - F.col(f"i_high_{x}"), F.lit(0.0)) for x in axes]
        near = sum((g * g for g in gaps), F.lit(0.0)) <= epsilon**2
        finer = pairs.join(side("i"), "i").join(side("j"), "j").where((F.col("i_node") <= F.col("j_node")) & near)
        pairs = scratch.save(finer.select(F.col("i_node").alias("i"), F.col("j_node").alias("j")))
    return pairs


def _compare(rows, cosine: float):
    pair, held = None, []
    for row in rows:
        if row[:2] != pair:
            yield from _links(pair, held, cosine)
            pair, held = row[:2], []
        held.append(row[2:])
    yield from _links(pair, held, cosine)


def _links(pair, rows, cosine: float):
    """(key, null, number of links) of each vector with any, and (key, key, 0) of links that
    connect all linked vectors."""
    if not rows:
        return
    first = sum(r[0] == pair[0] for r in rows)
    keys, copies = [r[1] for r in rows], np.array([r[2] for r in rows], np.float64)
    units = np.frombuffer(b"".join(r[3] for r in rows)).reshape(len(rows), -1)
    other = 0 if pair[0] == pair[1] else first
    links, group = np.zeros(len(rows)), np.arange(len(rows))
    for at in range(0, first, STRIP):
        near = units[at : min(at + STRIP, first)] @ units[other:].T >= cosine
        if not other:
            near[np.arange(len(near)), at + np.arange(len(near))] = True
        links[at : at + len(near)] += near @ copies[other:]
        if other:
            links[other:] += copies[at : at + len(near)] @ near
        for k in np.flatnonzero(near.sum(axis=1) > (0 if other else 1)):
            linked = other + np.flatnonzero(near[k])
            groups, where = np.unique(group[linked], return_index=True)
            new = groups != group[at + k]
            for place in linked[where[new]]:
                yield keys[at + k], keys[place], 0
            if new.any():
                group[np.isin(group, groups[new])] = group[at + k]
    for k in np.flatnonzero(links):
        yield keys[k], None, int(links[k]) - (not other)
