"""Near-duplicate documents by b-bit MinHash.

1. Each distinct set of word shingles gets the minima of `BANDS * ROWS` hash functions. Only
   the low `BITS` bits of each minimum are kept, packed into one signature; the full minima
   serve to form the band keys.
2. Sets with a band key in common are candidates. At first each set is paired with one other,
   the smallest in any of its bands, so that there are no more pairs than sets.
3. Equal bits of two signatures, less those expected by chance, estimate their similarity.
   Pairs far below the threshold end here; the others are confirmed on the full sets.
4. A band whose sets are not yet in one component is searched again, for every pair across
   components, in blocks whose size is bounded. Only links that join components leave a task.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.arrow import map_rows, map_stream
from ratingkit.llm.components import connected_components
from ratingkit.llm.hashing import mix, shingle_hashes
from ratingkit.llm.scratch import Scratch

#: Two sets at a similarity of 0.75 share none of the bands once in 400,000 times.
BANDS, ROWS = 48, 5
BITS = 4
#: Standard deviations that an estimate may fall short of the threshold.
SLACK = 6.0
#: Sets compared at once within one band.
BLOCK = 1024

_HASHES = BANDS * ROWS
_SEEDS = np.random.default_rng(7).integers(1, 2**32, (2, _HASHES, 1), dtype=np.uint32)
_SEEDS[1] |= np.uint32(1)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set that isn't empty."""
    low = np.full(_HASHES, 2**32 - 1, np.uint32)
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(folded), 2048):
        np.minimum(low, ((folded[at : at + 2048] ^ _SEEDS[0]) * _SEEDS[1]).min(axis=1), out=low)
    return low


def band_keys(low: np.ndarray) -> np.ndarray:
    key = np.arange(BANDS, dtype=np.uint64)
    for column in low.reshape(BANDS, ROWS).T:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key.view(np.int64)


def pack(low: np.ndarray) -> bytes:
    """The low bits of all minima, bit plane by bit plane."""
    planes = (low[None, :] >> np.arange(BITS, dtype=np.uint32)[:, None]) & np.uint32(1)
    return np.packbits(planes.astype(np.uint8), axis=1).tobytes()


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity from packed signatures (bytes in the last axis), corrected for the minima
    that agree in their low bits by chance."""
    differs = np.bitwise_or.reduce((a ^ b).reshape(*np.broadcast_shapes(a.shape, b.shape)[:-1], BITS, a.shape[-1] // BITS), axis=-2)
    equal = 1 - np.bitwise_count(differs).sum(axis=-1, dtype=np.int32) / _HASHES
    chance = 2.0**-BITS
    return (equal - chance) / (1 - chance)


def least_estimate(similarity: float) -> float:
    equal = similarity + (1 - similarity) * 2.0**-BITS
    return similarity - SLACK * (equal * (1 - equal) / _HASHES) ** 0.5 / (1 - 2.0**-BITS)


def _compact(shingles: np.ndarray) -> bytes:
    """The set as sorted 40-bit values."""
    return np.unique(shingles >> np.uint64(24)).view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _expand(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // 5, 8), np.uint8)
    wide[:, :5] = np.frombuffer(packed, np.uint8).reshape(-1, 5)
    return wide.view(np.uint64).ravel()


def _set_key(shingles: np.ndarray) -> int | None:
    return int(mix(mix(shingles).sum(keepdims=True)).view(np.int64)[0]) if len(shingles) else None


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = 0.75, words: int = 5) -> DataFrame:
    """Group documents whose sets of `words`-word shingles overlap by `similarity` or more
    (intersection over union), directly or through other documents.

    Returns one row per row of `docs`: the id, `n_shingles`, `component_id` (smallest id of
    the group) and `kept`, true for the row with that id. A text of fewer words is one
    shingle. A document with null text or no words is a group of its own, as is one with a
    null id, whose `component_id` is null and which is kept. Rows that repeat an id belong to
    the groups of their own texts. Other columns of `docs` are ignored.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def sign(id_, text):
        shingles = shingle_hashes(text, words)
        if len(shingles):
            low = minima(shingles)
            yield id_, len(shingles), _set_key(shingles), pack(low), band_keys(low)
        else:
            yield id_, 0, None, None, None

    id_type = texts.schema["id"].dataType.simpleString()
    signed = scratch.save(map_rows(texts, f"id {id_type}, n_shingles bigint, key bigint, signature binary, bands array<bigint>", sign))
    sets = signed.where("key is not null").groupBy("key").agg(F.first(F.struct("signature", "bands")).alias("s")).select("key", "s.*")
    signatures = scratch.save(sets)
    bands = signatures.select("key", F.posexplode("bands").alias("place", "band")).select("key", "band")
    heads = bands.groupBy("band").agg(F.min("key").alias("head"), F.count("*").alias("size")).where("size > 1")
    shared = scratch.save(bands.join(heads, "band"))

    members = _members(texts, shared.select("key").distinct(), signatures, words, scratch)
    compare = _Comparison(similarity)
    first = shared.where("key <> head").groupBy(F.col("key").alias("b")).agg(F.min("head").alias("a"))
    side = lambda name: members.select(*[F.col(c).alias(f"{name}_{c}") for c in ("key", "signature", "shingles")])
    pairs = first.join(side("a"), F.col("a") == F.col("a_key")).join(side("b"), F.col("b") == F.col("b_key")).select(*side("a").columns, *side("b").columns)
    links = scratch.save(map_rows(pairs, "a bigint, b bigint", compare.pair))
    labels = scratch.save(connected_components(links, scratch))
    more = scratch.save(map_stream(_open_bands(shared, labels, members), "a bigint, b bigint", compare.bands))
    groups = labels if more.isEmpty() else connected_components(links.unionByName(more), scratch)

    keyed = signed.select("id", "n_shingles", "key").join(groups.withColumnRenamed("node", "key"), "key", "left")
    keyed = scratch.save(keyed.withColumn("component", F.coalesce("component", "key")))
    smallest = keyed.where("component is not null").groupBy("component").agg(F.min("id").alias("smallest"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("smallest", "id"))
    return keyed.join(smallest, "component", "left").select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")
    )


def keep_one_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """`docs` with one document of each group of near duplicates, and all columns.

    Rows that repeat an id and its text count once; rows that repeat an id with other texts
    stay or go together. Rows with a null id stay.
    """
    groups = near_duplicates(docs, id_column, text_column, **options)
    kept = groups.where("kept").select(id_column)
    named = docs.join(kept, id_column, "left_semi").dropDuplicates([id_column, text_column])
    return named.select(docs.columns).unionByName(docs.where(F.col(id_column).isNull()))


def _members(texts: DataFrame, wanted: DataFrame, signatures: DataFrame, words: int, scratch: Scratch) -> DataFrame:
    """key, signature and full set of the sets that share a band with others."""

    def compact(text):
        shingles = shingle_hashes(text, words)
        if len(shingles):
            yield _set_key(shingles), _compact(shingles)

    sets = map_rows(texts.select("text"), "key bigint, shingles binary", compact)
    sets = sets.join(wanted, "key", "left_semi").dropDuplicates(["key"])
    return scratch.save(sets.join(signatures.select("key", "signature"), "key"))


def _open_bands(shared: DataFrame, labels: DataFrame, members: DataFrame) -> DataFrame:
    """The sets of bands that hold several components, grouped by pairs of blocks."""
    placed = shared.join(labels.withColumnRenamed("node", "key"), "key", "left")
    placed = placed.select("band", "key", "size", F.coalesce("component", "key").alias("component"))
    several = placed.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y").select("band")
    left = placed.join(several, "band").join(members, "key")
    # Each set goes to the tasks of all pairs of blocks that hold its own block.
    blocks = F.ceil(F.col("size") / BLOCK)
    left = left.withColumn("block", F.pmod(F.xxhash64("key"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
    pair = F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")
    left = left.select("band", *pair, "block", "key", "component", "signature", "shingles")
    return left.repartition("band", "i", "j").sortWithinPartitions("band", "i", "j")


class _Comparison:
    """Compares sets by their signatures first, then in full."""

    def __init__(self, similarity: float):
        self.similarity, self.least = similarity, least_estimate(similarity)

    def similar(self, one: int, others: np.ndarray, signatures: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
        """Which of `others` are linked with set `one`, by their places."""
        others = others[estimated_similarity(signatures[one], signatures[others]) >= self.least]
        if not len(others):
            return others
        own, sizes = sets[one], np.array([len(sets[k]) for k in others])
        values = np.concatenate([sets[k] for k in others])
        there = own[np.minimum(np.searchsorted(own, values), len(own) - 1)] == values
        common = np.add.reduceat(there, np.cumsum(sizes) - sizes, dtype=np.int64)
        return others[common >= self.similarity * (len(own) + sizes - common)]

    def pair(self, a, a_signature, a_set, b, b_signature, b_set):
        signatures = np.frombuffer(a_signature + b_signature, np.uint8).reshape(2, -1)
        if len(self.similar(0, np.array([1]), signatures, [_expand(a_set), _expand(b_set)])):
            yield a, b

    def bands(self, rows):
        for (_, i, j), group in groupby(rows, key=lambda row: row[:3]):
            block, keys, component, signatures, sets = zip(*(row[3:] for row in group), strict=True)
            block, component = np.array(block), np.array(component)
            signatures = np.frombuffer(b"".join(signatures), np.uint8).reshape(len(keys), -1)
            sets = [_expand(s) for s in sets]
            for one in np.flatnonzero(block == i):
                others = np.flatnonzero((block == j) & (component != component[one]))
                others = others[others > one] if i == j else others
                for k in self.similar(one, others, signatures, sets):
                    if component[k] != component[one]:
                        yield keys[one], keys[k]
                        component[component == component[k]] = component[one]
