"""Remove passages of `LENGTH` bytes or more that also start elsewhere in a corpus.

A suffix array of a whole corpus would have an entry per byte. This one is sparse: among the
`GRAM`-byte strings in each stretch of `LENGTH` bytes, the one with the smallest hash is
chosen. Equal stretches choose equal strings, so that repeated passages meet in the array
though it has an entry for about every hundredth byte only. As only equality over a fixed
length counts, the suffixes are sorted by the hash of that string.

1. The corpus is added in batches to a family of such arrays (`SuffixLevels`). A new batch is
   merged against every level to find common strings; levels of equal size become one.
2. Stretches next to each other that chose the same string form a run. Runs that are equal as
   a whole repeat entirely.
3. Where different runs share their string, one run of each kind is compared stretch by
   stretch: these are the places where a repeated passage begins or ends. The runs of one
   string meet in one task. If they are too many for that, their stretches are counted by hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.arrow import map_rows, map_stream
from ratingkit.llm.hashing import mix, powers, running_sums
from ratingkit.llm.scratch import Scratch

LENGTH, GRAM = 400, 200
WIDTH = LENGTH - GRAM + 1
#: Stretches hashed at once, which bounds the memory for a text of any length.
BLOCK = 1 << 16
#: Runs with the same string that one task compares at most.
GROUP = 10_000
#: Batches in which a corpus is added to the arrays.
BATCHES = 4


class SuffixLevels:
    """Sorted tables of the strings seen so far, the largest first, each about twice the next."""

    def __init__(self, scratch: Scratch):
        self.scratch = scratch
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, suffixes: DataFrame) -> DataFrame:
        """Add a batch (`gram`, and `inner` if it occurs again nearby). Returns the distinct strings of the
        batch that occur in it more than once or in an earlier batch."""
        batch = self.scratch.save(suffixes.groupBy("gram").agg(((F.count("*") > 1) | F.max("inner")).alias("again")).sortWithinPartitions("gram"))
        common = [batch.where("again").select("gram")]
        common += [batch.join(level, "gram", "left_semi").select("gram") for _, level in self.levels]
        found = self.scratch.save(reduce(DataFrame.unionByName, common).distinct())
        self.levels.append((1, batch.select("gram")))
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, one), (_, other) = self.levels.pop(), self.levels.pop()
            merged = one.unionByName(other).distinct().sortWithinPartitions("gram")
            self.levels.append((2 * size, self.scratch.save(merged)))
        return found


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each `width` consecutive values, from running minima within blocks."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, 2**64 - 1, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[width - 1 : width - 1 + n])


def _blocks(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    for at in range(0, len(text) - LENGTH + 1, BLOCK):
        yield at, np.frombuffer(text, np.uint8, min(BLOCK + LENGTH - 1, len(text) - at), at)


def runs(text: bytes) -> list[np.ndarray]:
    """start, number of stretches, gram, hash of the whole and whether the gram occurs in it
    more than once, for each run."""
    out = []
    for at, data in _blocks(text):
        sums, inverse = running_sums(data), powers(len(data))[1]
        grams = mix((sums[GRAM:] - sums[:-GRAM]) * inverse[: len(data) - GRAM + 1])
        least = _sliding_minimum(grams, WIDTH)
        first = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
        size = np.diff(np.append(first, len(least)))
        # A run of more than WIDTH stretches is cut, so that all of a run overlap.
        cuts = -(-size // WIDTH)
        first = np.repeat(first, cuts) + WIDTH * (np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts))
        last = np.append(first[1:], len(least)) - 1
        gram = least[first]
        inside = np.arange(WIDTH)
        leftmost = first + (grams[first[:, None] + inside] == gram[:, None]).argmax(axis=1)
        rightmost = last + WIDTH - 1 - (grams[last[:, None] + inside[::-1]] == gram[:, None]).argmax(axis=1)
        whole = mix((sums[last + LENGTH] - sums[first]) * inverse[first] + (last - first).astype(np.uint64))
        out.append((at + first, last - first + 1, gram.view(np.int64), whole.view(np.int64), leftmost != rightmost))
    return [np.concatenate(c) for c in zip(*out, strict=True)]


def stretches(text: bytes) -> np.ndarray:
    """Hashes of all stretches of a short text."""
    sums = running_sums(np.frombuffer(text, np.uint8))
    return mix((sums[LENGTH:] - sums[:-LENGTH]) * powers(len(text))[1][: len(text) - LENGTH + 1])


def _encode(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _sample(texts: DataFrame) -> DataFrame:
    """The runs of all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [(doc.as_py(), runs(_encode(text.as_py()))) for doc, text in zip(*part.columns, strict=True)]
                docs = np.repeat([doc for doc, _ in found], [len(columns[0]) for _, columns in found])
                rest = [np.concatenate(c) for c in zip(*(columns for _, columns in found), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (docs, *rest)], ["doc", "start", "n", "gram", "whole", "inner"])

    return texts.mapInArrow(run, "doc bigint, start bigint, n bigint, gram bigint, whole bigint, inner boolean")


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove each byte (of the text in UTF-8) that a `LENGTH`-byte string covers which also
    starts anywhere else, in the same text or another.

    Returns per row of `docs` the id, n_bytes, n_removed, n_spans (removed stretches without a
    gap) and kept (the other bytes, as binary). Null text counts as empty. The texts are judged
    as they come, not by what is left of others, so that no copy of a repeated passage stays.
    Rows that repeat an id and its text are copies like any others. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "repeated-passages")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    texts = texts.withColumn("doc", F.xxhash64(F.col("id").cast("string"), "text"))
    long_texts = texts.where(F.octet_length("text") >= LENGTH).select("doc", "text")

    every = scratch.save(_sample(long_texts))
    levels = SuffixLevels(scratch)
    common = [levels.add(every.where(F.pmod("doc", F.lit(BATCHES)) == k).select("gram", "inner")) for k in range(BATCHES)]
    shared = scratch.save(every.join(reduce(DataFrame.unionByName, common).distinct(), "gram", "left_semi"))

    kinds = shared.groupBy("gram", "whole").agg(F.count("*").alias("copies"), F.max("inner").alias("inner"), F.min(F.struct("doc", "start", "n")).alias("one"))
    kinds = scratch.save(kinds)
    mixed = kinds.groupBy("gram").agg(F.count("*").alias("kinds"), F.max("inner").alias("any_inner")).where("kinds > 1 or any_inner")
    mixed = scratch.save(mixed.select("gram", "kinds"))
    unsure = kinds.join(mixed, "gram").select("gram", "kinds", "one.*", "copies")
    parts = _repeated_parts(unsure, mixed, long_texts, scratch)

    entire = shared.join(kinds.where("copies > 1").select("gram", "whole"), ["gram", "whole"], "left_semi")
    spans = entire.select("doc", "start", (F.col("start") + F.col("n") - 1 + LENGTH).alias("end")).unionByName(parts)
    spans = spans.distinct().groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))

    def cut(id_, text, spans):
        text, kept, at, removed = _encode(text), [], 0, 0
        for start, end in _merged(spans or []):
            kept.append(text[at:start])
            at, removed = end, removed + 1
        kept = b"".join([*kept, text[at:]])
        yield id_, len(text), len(text) - len(kept), removed, kept

    id_type = texts.schema["id"].dataType.simpleString()
    both = texts.join(spans, "doc", "left").select("id", "text", "spans")
    return map_rows(both, f"id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary", cut).withColumnRenamed("id", id_column)


def _repeated_parts(unsure: DataFrame, mixed: DataFrame, texts: DataFrame, scratch: Scratch) -> DataFrame:
    """doc, start and end of what repeats in runs that are not repeated as a whole.

    unsure: one run (doc, start, n) of each kind, with its number of copies, its gram and the
    number of kinds with that gram, which `mixed` has too.
    """
    found = _compared_in_tasks(unsure.where(F.col("kinds") <= GROUP), texts)
    if not mixed.where(F.col("kinds") > GROUP).isEmpty():
        found = found.unionByName(_compared_by_hash(unsure.where(F.col("kinds") > GROUP), texts, scratch))
    found = scratch.save(found)
    return found.select("doc", F.col("first").alias("start"), (F.col("last") + LENGTH).alias("end"))


def _map_runs(unsure: DataFrame, texts: DataFrame, schema: str, function: Callable[[dict, bytes], tuple]) -> DataFrame:
    """Call `function` with each run and its bytes; doc comes first in the result."""
    run = F.struct("gram", "start", "n", (F.col("copies") > 1).alias("copied"))
    wanted = unsure.groupBy("doc").agg(F.collect_list(run).alias("runs"))

    def cut(doc, text, runs):
        text = _encode(text)
        for r in runs:
            yield doc, *function(r, text[r["start"] : r["start"] + r["n"] + LENGTH - 1])

    return map_rows(texts.join(wanted, "doc").select("doc", "text", "runs"), f"doc bigint, {schema}", cut)


def _compared_in_tasks(unsure: DataFrame, texts: DataFrame) -> DataFrame:
    """doc, first and last repeated stretch of each run, where all runs of a string fit in a task."""
    schema = "gram bigint, start bigint, copied boolean, bytes binary"
    pieces = _map_runs(unsure, texts, schema, lambda r, part: (r["gram"], r["start"], r["copied"], part))
    grouped = pieces.select("gram", "doc", "start", "copied", "bytes").repartition("gram").sortWithinPartitions("gram")
    return map_stream(grouped, "doc bigint, first bigint, last bigint", _compare)


def _compare(rows: Iterator[tuple]) -> Iterator[tuple]:
    """First and last repeated stretch of each run, by groups of rows with one gram."""
    for _, group in groupby(rows, key=lambda row: row[0]):
        group = [(*row[1:4], stretches(row[4])) for row in group]
        hashes = np.concatenate([g[3] for g in group])
        size = [len(g[3]) for g in group]
        run, place = np.repeat(np.arange(len(group)), size), np.concatenate([np.arange(n) for n in size])
        copied = np.array([g[2] for g in group])
        _, kind = np.unique(hashes, return_inverse=True)
        again = np.flatnonzero((np.bincount(kind, 1 + copied[run])[kind] > 1) & ~copied[run])
        for k, at in zip(*np.unique(run[again], return_index=True), strict=True):
            doc, start = group[k][:2]
            last = np.searchsorted(run[again], k, "right") - 1
            yield doc, start + int(place[again[at]]), start + int(place[again[last]])


def _compared_by_hash(unsure: DataFrame, texts: DataFrame, scratch: Scratch) -> DataFrame:
    """The same for strings with any number of runs: no task gets all runs of a string, nor all
    copies of a stretch.

    Each partition counts its own stretches before they are shuffled. The stretches that occur
    most are few, and are looked up where the runs are.
    """
    hashed = _map_runs(unsure, texts, "start bigint, copied boolean, hashes array<bigint>", lambda r, part: (r["start"], r["copied"], stretches(part).view(np.int64)))
    each = scratch.save(hashed).select("doc", "start", "copied", F.posexplode("hashes").alias("place", "hash"))
    counts = each.groupBy("hash").agg(F.sum(F.when(F.col("copied"), 2).otherwise(1)).alias("n"))
    again = scratch.save(counts.where("n > 1"))
    often = F.broadcast(again.where(F.col("n") > GROUP).select("hash"))
    seldom = again.where(F.col("n") <= GROUP).select("hash")
    open_ = each.where(~F.col("copied"))
    repeated = open_.join(often, "hash", "left_semi").unionByName(open_.join(often, "hash", "left_anti").join(seldom, "hash", "left_semi"))
    ends = repeated.groupBy("doc", "start").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    return ends.select("doc", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"))


def _merged(spans: list[dict]) -> Iterator[tuple[int, int]]:
    """Spans in order, with those joined that touch."""
    start = end = None
    for span in spans:
        if end is not None and span["start"] <= end:
            end = max(end, span["end"])
        else:
            if end is not None:
                yield start, end
            start, end = span["start"], span["end"]
    if end is not None:
        yield start, end
