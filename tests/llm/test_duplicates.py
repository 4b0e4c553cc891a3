"""Near duplicates, repeated passages and similar vectors against plain Python versions."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingkit.llm import near_duplicates, repeated_passages, similar_vectors

WORDS = [f"w{k}" for k in range(400)]


def components(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def shingles(text, n=5):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = rng.choices(WORDS, k=120)
    made = [" ".join(base), " ".join(base).upper(), None, "", " \n\t", "one two", "ONE two", "one two three"]
    for edits in (1, 1, 2, 2, 3, 3, 4, 5, 8):
        other = list(base)
        for _ in range(edits):
            other[rng.randrange(len(other))] = rng.choice(WORDS)
        made.append("  ".join(other))
    made += [" ".join(rng.choices(WORDS, k=n)) for n in (4, 5, 6, 3000)]
    return list(enumerate(made))


def test_near_duplicates_equal_all_pairs(spark, texts):
    sets = {i: shingles(t) for i, t in texts}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    label = components(sets, linked)
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumns({"key": F.lit(1), "component_id": F.lit("x")})
    found = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(s), label[i], label[i] == i) for i, s in sets.items()}
    kept = near_duplicates.keep_one_each(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in sets if label[i] == i)


def test_near_duplicates_of_nothing_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (7, "a b c d e f"), (9, "a b c d e f")], "doc_id long, text string")
    found = sorted(map(tuple, near_duplicates.near_duplicates(docs).collect()), key=str)
    assert found == [(7, 2, 7, True), (9, 2, 7, False), (None, 2, None, True)]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_signature_estimates_similarity():
    rng = np.random.default_rng(0)
    pool = rng.integers(0, 2**63, 1000, dtype=np.uint64)
    pack = lambda s: np.frombuffer(near_duplicates.pack(near_duplicates.minima(s)), np.uint8)
    assert abs(near_duplicates.estimated_similarity(pack(pool[:800]), pack(pool[200:])) - 0.6) < 0.12


def without_repeats(texts, length=400):
    counts = {}
    for t in texts:
        for k in range(len(t) - length + 1):
            counts[t[k : k + length]] = counts.get(t[k : k + length], 0) + 1
    for t in texts:
        covered = [False] * len(t)
        for k in range(len(t) - length + 1):
            if counts[t[k : k + length]] > 1:
                covered[k : k + length] = [True] * length
        spans = sum(c and not (k and covered[k - 1]) for k, c in enumerate(covered))
        yield len(t), sum(covered), spans, bytes(b for b, c in zip(t, covered) if not c)


def test_repeated_passages_equal_every_string(spark):
    rng = random.Random(5)
    part = "".join(rng.choices("abcdefghij ", k=900))
    made = [part, "x" * 30 + part[100:600] + "y" * 700, "ab" * 600, part[200:599], part[:450] + "q" + part[450:], "z" * 399,
            "w" * 401, part[:150] * 5, None, "", "é" + part[300:] + part[:500], "y" * 450, part[5:405] + "é" * 300]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string").withColumn("start", F.lit(1))
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_passages.remove_repeats(docs).collect()}
    assert found == dict(enumerate(without_repeats([(t or "").encode() for t in made])))
    assert repeated_passages.remove_repeats(docs.limit(0)).count() == 0


def test_passages_shared_by_more_runs_than_a_task_takes(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "GROUP", 3)
    rng = random.Random(6)
    new = lambda n: "".join(rng.choices("abcdefghij ", k=n))
    shared = new(430)
    made = [new(300) + shared + new(300) for _ in range(12)]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    found = {r.doc_id: hashlib.md5(r.kept).hexdigest() for r in repeated_passages.remove_repeats(docs).collect()}
    assert found == {k: hashlib.md5(e[3]).hexdigest() for k, e in enumerate(without_repeats([t.encode() for t in made]))}


def test_no_task_compares_more_runs_than_it_takes(spark, monkeypatch):
    compare = repeated_passages._compare

    def bounded(rows):
        rows = list(rows)
        assert max(Counter(row[0] for row in rows).values(), default=0) <= 3
        return compare(iter(rows))

    monkeypatch.setattr(repeated_passages, "GROUP", 3)
    monkeypatch.setattr(repeated_passages, "_compare", bounded)
    rng = random.Random(7)
    new = lambda n: "".join(rng.choices("abcdefghij ", k=n))
    shared, pair = new(500), new(700)
    made = [new(300) + shared + new(300) for _ in range(9)] + [new(90) + pair + new(90), pair, "y" * 900, shared, shared]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_passages.remove_repeats(docs).collect()}
    assert found == dict(enumerate(without_repeats([t.encode() for t in made])))


@pytest.mark.parametrize("block", [4096, 16])
def test_similar_vectors_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(similar_vectors, "BLOCK", block)
    rng = np.random.default_rng(2)
    centers = rng.normal(size=(6, 8))
    made = [(c + rng.normal(scale=0.12, size=8)).tolist() for c in centers for _ in range(12)] + [centers[0].tolist()] * 5
    made += [(3 * centers[1]).tolist(), None, [0.0] * 8, [float("nan")] * 8, [None, *[1.0] * 7], []]
    usable = {k: np.array(v) / np.linalg.norm(v) for k, v in enumerate(made[:-5])}
    linked = [(a, b) for a in usable for b in usable if a < b and usable[a] @ usable[b] >= 0.95]
    label = components(range(len(made)), linked)
    vectors = spark.createDataFrame(list(enumerate(made)), "vec_id long, embedding array<double>").withColumn("key", F.lit(0))
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vectors.similar_vectors(vectors).collect()}
    assert found == {k: (sum(k in pair for pair in linked), label[k], label[k] == k) for k in range(len(made))}
