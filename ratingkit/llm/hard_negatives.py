"""Mine hard negatives: rows of another label that score nearly as high as an anchor's positives.

All anchors are compared with all rows, in blocks. Within a group of anchors, a spanning tree
joins each anchor to a near one, its parent. The score of a row with an anchor differs from that
with the parent by at most the length of the edge times the length of the row. So the bounds of
the scores are known before any product is computed, and only rows whose bounds reach into a
wanted window of scores are scored again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingkit.llm.arrow import map_rows, map_stream
from ratingkit.llm.scratch import Scratch

#: Anchors in a tree, and rows that are compared with it at once.
GROUP, BLOCK = 256, 8192
#: Products of longer vectors might not be exact in double precision.
LONGEST = 2.0**53


def scaled(values: list | None, scale: float) -> np.ndarray | None:
    """Each component times `scale`, rounded down; None for null or a component that is null or
    not finite, and for vectors too long for exact products."""
    if values is None or None in values:
        return None
    v = np.floor(np.array(values, np.float64) * scale)
    return v if np.isfinite(v).all() and v @ v < LONGEST else None


def spanning_tree(points: np.ndarray) -> list[tuple[int, int, float]]:
    """A shortest spanning tree from point 0: (point, parent, distance), parents first."""
    near, parent = np.full(len(points), np.inf), np.zeros(len(points), int)
    edges, at, left = [(0, -1, 0.0)], 0, np.ones(len(points), bool)
    left[0] = False
    while left.any():
        distance = np.sqrt(((points - points[at]) ** 2).sum(axis=1))
        closer = left & (distance < near)
        near[closer], parent[closer] = distance[closer], at
        at = int(np.where(left, near, np.inf).argmin())
        left[at] = False
        edges.append((at, int(parent[at]), float(near[at])))
    return edges


def _best(scores: np.ndarray, ids: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """The `count` rows with the highest scores, ties by smaller id."""
    if len(rows) > count:
        rows = rows[scores[rows] >= np.partition(scores[rows], -count)[-count]]
    return rows[np.lexsort((ids[rows], -scores[rows]))][:count]


def _search(anchors: list[tuple], rows: tuple, count: int, windows: Callable) -> Iterator[tuple]:
    """The best rows of a block in each window of each anchor: anchor's place, number of the
    window, row's id and score.

    anchors: (place, id, label, vector, goals). rows: ids, labels, vectors and their lengths.
    windows(anchor, ids, labels): pairs of (least and highest score, rows that may be taken).
    """
    ids, labels, vectors, lengths = rows
    points = np.array([a[3] for a in anchors])
    tree = spanning_tree(points)
    children = np.bincount([parent for _, parent, _ in tree[1:]], minlength=len(points))
    bounds = {-1: (np.full(len(ids), -np.inf), np.full(len(ids), np.inf))}
    for at, parent, distance in tree:
        low, high = bounds[parent]
        reach = distance * lengths * (1 + 1e-9) + 1e-3
        low, high = low - reach, high + reach
        parts = list(windows(anchors[at], ids, labels))
        open_ = np.zeros(len(ids), bool)
        for (least, most), allowed in parts:
            near = allowed & (high >= least) & (low <= most)
            surely = low[near & (low >= least) & (high <= most)]
            if len(surely) > count:
                near &= high >= np.partition(surely, -count)[-count]
            open_ |= near
        if parent < 0:
            open_[:] = True
        scores = np.full(len(ids), np.nan)
        scores[open_] = vectors[open_] @ points[at]
        low, high = np.where(open_, scores, low), np.where(open_, scores, high)
        for number, ((least, most), allowed) in enumerate(parts):
            for row in _best(scores, ids, np.flatnonzero(allowed & (scores >= least) & (scores <= most)), count):
                yield anchors[at][0], number, ids[row].item(), int(scores[row])
        if children[at]:
            bounds[at] = low, high
        if parent >= 0:
            children[parent] -= 1
            if not children[parent]:
                del bounds[parent]


def _compare(rows: DataFrame, anchors: DataFrame, count: int, windows: Callable, scratch: Scratch) -> DataFrame:
    """Search every block of rows for every group of anchors.

    Returns anchor (its place), number (of the window), id, score and rank from 1."""
    blocks = scratch.save(rows.select("size", "block").distinct())
    trees = anchors.groupBy("size", "tree").agg(F.collect_list(F.struct("place", "id", "label", "vector", "goals")).alias("anchors"))
    trees = blocks.join(trees, "size").select("size", "block", F.lit(None).cast("bigint").alias("id"), F.lit(None).cast("bigint").alias("label"), F.lit(None).cast("binary").alias("vector"), "anchors")
    members = rows.select("size", "block", "id", "label", "vector", F.lit(None).cast(trees.schema["anchors"].dataType).alias("anchors"))
    both = members.unionByName(trees).withColumn("later", F.col("anchors").isNotNull())
    both = both.repartition("size", "block").sortWithinPartitions("size", "block", "later")

    def search(stream: Iterator[tuple]) -> Iterator[tuple]:
        for _, block in groupby(stream, key=lambda row: row[:2]):
            held, packed = [], None
            for _, _, id_, label, vector, group in block:
                if group is None:
                    held.append((id_, label, np.frombuffer(vector, np.int32)))
                    continue
                if packed is None:
                    vectors = np.array([v for _, _, v in held], np.float64)
                    packed = np.array([i for i, _, _ in held]), np.array([k for _, k, _ in held]), vectors, np.sqrt((vectors**2).sum(axis=1))
                    held = []
                group = [(a["place"], a["id"], a["label"], np.frombuffer(a["vector"], np.int32).astype(np.float64), a["goals"]) for a in group]
                yield from _search(group, packed, count, windows)

    found = map_stream(both.select("size", "block", "id", "label", "vector", "anchors"), "anchor bigint, number int, id bigint, score bigint", search)
    order = Window.partitionBy("anchor", "number").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine(vectors: DataFrame, is_anchor: Column, id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding", *,
         scale: float = 256, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90) -> DataFrame:
    """The hardest negatives of each anchor and positive.

    A score is the inner product of two vectors whose components are multiplied by `scale` and
    rounded down. The positives of an anchor are its `positives` highest other rows of the same
    label; the negatives of each are the `negatives` highest rows of other labels whose score is
    `least` to `most` percent of the positive's. Ties go to the smaller id.

    Returns anchor_id, positive_id, rank (of the negative, from 1), negative_id, positive_score and
    negative_score. Rows take no part if the label, the id, the vector or one of its components is
    null or not finite. Only vectors of the same length are compared. Rows with the same id are
    never each other's positives. Other columns are ignored.
    """
    scratch = Scratch(vectors.sparkSession, "hard-negatives")

    def prepare(id_, label, values, anchor):
        v = scaled(values, scale)
        if v is not None:
            yield id_, label, bool(anchor), len(v), v.astype(np.int32).tobytes()

    known = vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
    known = known.select(F.col(id_column).cast("bigint"), F.col(label_column).cast("bigint"), vector_column, is_anchor)
    rows = map_rows(known, "id bigint, label bigint, anchor boolean, size int, vector binary", prepare)
    rows = scratch.save(rows.withColumn("place", F.monotonically_increasing_id()))
    rows = rows.withColumn("block", F.floor(F.col("place") / BLOCK))
    # Anchors of one label are likely to be near each other.
    chosen = rows.where("anchor").repartitionByRange("size", "label", "id").sortWithinPartitions("size", "label", "id")
    chosen = scratch.save(chosen.withColumn("tree", F.floor(F.monotonically_increasing_id() / GROUP)))

    def same_label(anchor, ids, labels):
        yield (-np.inf, np.inf), (labels == anchor[2]) & (ids != anchor[1])

    def other_labels(anchor, ids, labels):
        other = labels != anchor[2]
        for score in anchor[4]:
            yield (-(-least * score // 100), most * score // 100), other

    first = _compare(rows, chosen.withColumn("goals", F.array().cast("array<bigint>")), positives, same_label, scratch)
    first = scratch.save(first.select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))
    # Positives with the same score have the same negatives.
    goals = first.groupBy("anchor").agg(F.sort_array(F.collect_set("positive_score")).alias("goals"))
    goals = scratch.save(goals.withColumnRenamed("anchor", "place"))
    second = _compare(rows, chosen.join(goals, "place"), negatives, other_labels, scratch)
    scored = second.join(goals.withColumnRenamed("place", "anchor"), "anchor").select(
        "anchor", F.get("goals", F.col("number")).alias("positive_score"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    names = chosen.select(F.col("place").alias("anchor"), F.col("id").alias("anchor_id"))
    return first.join(scored, ["anchor", "positive_score"]).join(names, "anchor").select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
