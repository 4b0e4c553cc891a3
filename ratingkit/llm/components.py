"""Connected components of a link table, by alternating large-star and small-star steps.

Each step replaces a node's links by links to the smallest node near it, so that every
component shrinks to a star around its smallest node in a number of rounds that grows with
the logarithm of its diameter. The links never leave the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each linked node with the smallest node it can reach.

    links: columns `a` and `b` of one ordered type; order and repeats don't matter, links
    with a null end or from a node to itself are ignored.
    Returns `node` and `component`, one row per node that has a link; empty for no links.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
    stars = scratch.save(pairs.distinct())
    before = _fingerprint(stars)
    while before[0]:
        larger = scratch.save(_small_star(_large_star(stars)))
        scratch.drop(stars)
        stars, after = larger, _fingerprint(larger)
        if after == before:
            break
        before = after
    centers = stars.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(centers)


def _fingerprint(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


def _large_star(stars: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node in its neighbourhood."""
    both = stars.select(F.col("hi").alias("node"), F.col("lo").alias("near")).union(stars.select("lo", "hi"))
    smallest = both.groupBy("node").agg(F.min(F.least("node", "near")).alias("center"))
    moved = stars.select(F.col("lo").alias("node"), F.col("hi").alias("near")).join(smallest, "node")
    return moved.select(F.col("near").alias("hi"), F.col("center").alias("lo")).distinct()


def _small_star(stars: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = stars.groupBy("hi").agg(F.min("lo").alias("center"))
    moved = stars.join(smallest, "hi").where("lo <> center").select(F.col("lo").alias("hi"), F.col("center").alias("lo"))
    return smallest.select("hi", F.col("center").alias("lo")).union(moved).distinct()
