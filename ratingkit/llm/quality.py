"""Text quality by ordinal regression on graded ratings.

A cumulative-link model: a text's worth is the sum of one weight per hashed word in it, and
the grades are cut from that scale by ordered thresholds,
P(grade <= k) = sigmoid(threshold[k] - worth). All grades share the weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.arrow import map_rows
from ratingkit.llm.hashing import word_hashes

BUCKETS = 1 << 18
#: Rated texts to learn from at most.
MOST_RATED = 10_000
#: Tasks that find the words of these texts.
TASKS = 32
_PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())
_WORDS = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))
_CAPITALS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"A" * 26)
_LOWER = b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))


def features(text: str | None) -> np.ndarray:
    """Buckets of the distinct words of a text, and of what they are written with besides
    small letters: punctuation, capitals and digits."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = word_hashes(data.translate(_WORDS).lower())
    shapes = word_hashes(data.translate(_CAPITALS, _LOWER))
    return np.unique(np.concatenate([words, ~shapes]) % np.uint64(BUCKETS)).astype(np.int32)


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tail_probabilities(self, text: str | None) -> np.ndarray:
        """P(grade > k) for each grade k but the highest."""
        return _sigmoid(self.weights[features(text)].sum(dtype=np.float64) - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _towards_zero(weights: np.ndarray, by: np.ndarray) -> np.ndarray:
    return weights - np.clip(weights, -by, by)


def fit(texts: list[np.ndarray], grades: np.ndarray, n_grades: int, epochs: int = 20, batch: int = 64, rate: float = 0.1, shrink: float = 2e-3) -> GradeModel:
    """Maximum likelihood by AdaGrad, from the features of each text and its grade.

    `shrink` is an L1 penalty per text: without it, the many words of a long text that mean
    nothing would add up and hide the few that do. A word pays what it owes when it next
    occurs, so a step costs as much as its texts have words.
    """
    rng = np.random.default_rng(0)
    shares = np.array([(np.sum(grades <= k) + 0.5) / (len(grades) + 1) for k in range(n_grades - 1)])
    thresholds = np.log(shares / (1 - shares))
    weights, seen = np.zeros(BUCKETS), np.full(BUCKETS, 1e-2)
    seen_cuts = np.full(n_grades - 1, 1e-2)
    rows_done, rows_paid = 0, np.zeros(BUCKETS, np.int64)
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            own = [texts[r] for r in rows]
            place, row = np.concatenate(own), np.repeat(np.arange(len(rows)), [len(t) for t in own])
            owed = rate / np.sqrt(seen[place]) * shrink * (rows_done - rows_paid[place])
            current = _towards_zero(weights[place], owed)
            worth = np.bincount(row, current, len(rows))
            # With a grade between two thresholds, the likelihood's slope in the worth is
            # P(grade <= upper) + P(grade <= lower) - 1.
            cut = np.concatenate([[-np.inf], thresholds, [np.inf]])
            upper, lower = _sigmoid(cut[grades[rows] + 1] - worth), _sigmoid(cut[grades[rows]] - worth)
            # A word of several texts is in `place` several times, each time with the same values.
            slope = np.bincount(place, (upper + lower - 1)[row], BUCKETS)[place]
            seen[place] = seen[place] + slope**2
            pace = rate / np.sqrt(seen[place])
            weights[place] = _towards_zero(current + pace * slope, pace * shrink * len(rows))
            rows_done += len(rows)
            rows_paid[place] = rows_done
            inside = np.maximum(upper - lower, 1e-9)
            step = np.zeros(n_grades + 1)
            np.add.at(step, grades[rows] + 1, upper * (1 - upper) / inside)
            np.add.at(step, grades[rows], -lower * (1 - lower) / inside)
            seen_cuts += step[1:-1] ** 2
            thresholds = np.maximum.accumulate(thresholds + rate * step[1:-1] / np.sqrt(seen_cuts))
    weights = _towards_zero(weights, rate / np.sqrt(seen) * shrink * (rows_done - rows_paid))
    return GradeModel(weights.astype(np.float32), thresholds)


def train(rated: DataFrame, n_grades: int, most_rows: int = MOST_RATED) -> GradeModel:
    """Learn from `text` and `grade` (0 to n_grades - 1) of at most `most_rows` rows, chosen by
    a hash of the text; that bounds what the driver holds. Rows with a null are ignored; with
    no rows left, all texts get the same probabilities."""
    known = rated.select("text", F.col("grade").cast("int")).where("text is not null and grade is not null")
    chosen = known.orderBy(F.xxhash64("text"), "grade").limit(most_rows).repartition(TASKS)
    rows = map_rows(chosen, "places array<int>, grade int", lambda text, grade: [(features(text), grade)]).toArrow()
    texts = [places.values.to_numpy() for places in rows["places"]]
    return fit(texts, rows["grade"].to_numpy().astype(np.int64), n_grades)


def grade(docs: DataFrame, model: GradeModel, least_grade: int, probability: float = 0.5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Grade every row by its whole text.

    Returns the id, expected_grade, tail_probability (of `least_grade` or better) and kept
    (that it is `probability` or more). Null text counts as empty. Other columns are ignored.
    """

    def predict(id_, text):
        tails = model.tail_probabilities(text)
        tail = float(tails[least_grade - 1])
        yield id_, float(tails.sum()), tail, tail >= probability

    id_type = docs.schema[id_column].dataType.simpleString()
    out = map_rows(docs.select(id_column, text_column), f"id {id_type}, expected_grade double, tail_probability double, kept boolean", predict)
    return out.withColumnRenamed("id", id_column)
