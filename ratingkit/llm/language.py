"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit, a binary classifier on character n-grams
tells the languages with a 1 from those with a 0. A text gets the language whose codeword has
the smallest logistic loss against the classifiers' outputs; as codewords differ in several
bits, a wrong bit or two does not change the answer. If no codeword stands out, the text is
flagged as ambiguous.

The codewords only tell languages from each other. Whether a text is in the one it got follows
from how frequent the n-grams of its best stretch are there, against labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.arrow import filter_texts, map_rows, map_stream

UNDETERMINED = "und"
BUCKETS = 1 << 16
#: Bytes whose n-grams are looked up at once.
BLOCK = 1 << 16
#: Up to so many languages, there is a bit for every way to split them in two.
EXHAUSTIVE = 7
#: Bytes that must fit a language. One such stretch is enough, as clean texts also hold numbers and keys.
STRETCH = 50
#: Share of labelled texts that may fit worse than the limit, so that a few wrong labels don't lower it.
MISLABELLED = 1e-4


def has_letter(text: str) -> bool:
    """True if a character is a letter by its Unicode category, which signs such as ½ and ① aren't."""
    return any(map(str.isalpha, text))


def _blocks(text: str) -> Iterator[list[np.ndarray]]:
    """For each block of a text, the buckets of its 2-, 3- and 4-byte n-grams in order."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass"), np.uint8)
    for at in range(0, len(data), BLOCK):
        b, block = data[at : at + BLOCK + 3].astype(np.uint32), []
        for n in (2, 3, 4):
            if len(b) >= n:
                h = np.full(len(b) - n + 1, n, np.uint32)
                for k in range(n):
                    h = (h + b[k : len(b) - n + 1 + k]) * np.uint32(0x9E3779B1)
                block.append(h >> np.uint32(16))
        yield block


def _ngrams(text: str) -> Iterator[np.ndarray]:
    """Buckets of the 2- to 4-byte n-grams of a text, in parts."""
    for block in _blocks(text):
        yield from block


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 per language."""
    if languages <= EXHAUSTIVE:
        splits = np.arange(1, max(1, 2 ** (languages - 1)))
        return 1 - 2 * ((splits[None, :] >> np.arange(languages)[:, None]) & 1).astype(np.int8)
    rng = np.random.default_rng(languages)
    bits = 15 * int(np.ceil(np.log2(languages)))
    return np.stack([rng.permutation(np.where(np.arange(languages) % 2, 1, -1)) for _ in range(bits)], axis=1).astype(np.int8)


@dataclass
class LanguageModel:
    languages: list[str]
    #: One column of n-gram weights per bit of the codewords.
    weights: np.ndarray
    codes: np.ndarray
    #: How often each language has each n-gram, and half a time more.
    counts: np.ndarray
    #: Mean logarithm of an n-gram's share in each language.
    typical: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its share of the decoding weight, 0 to 1."""
        if not self.languages or not text or not has_letter(text):
            return UNDETERMINED, 0.0
        total, n = np.zeros(self.weights.shape[1]), 0
        for buckets in _ngrams(text):
            total += np.ones(len(buckets), np.float32) @ self.weights.take(buckets, axis=0)
            n += len(buckets)
        # N-grams overlap, so the evidence grows slower than their number.
        margins = total / n**0.5
        loss = np.logaddexp(0, -self.codes * margins).sum(axis=1)
        best = int(loss.argmin())
        return self.languages[best], float(1 / np.exp(loss[best] - loss).sum())

    def fit(self, text: str, lang: str, learned: bool = False) -> float:
        """How well the best stretch of a text fits a language; about 0 for a typical one.

        learned: the model learned from this text, whose own n-grams then don't count. The less
        text there is, the nearer to 0 the fit, as a few rare n-grams say little.
        """
        k = self.languages.index(lang)
        counts, best = self.counts[k], -np.inf
        if learned:
            counts = counts - np.bincount(np.concatenate(list(_ngrams(text))), minlength=BUCKETS)
        level = self.typical[k] + np.log(counts.sum())
        for at, block in enumerate(_blocks(text)):
            size = min(map(len, block), default=0)
            if at and size < STRETCH:
                continue
            each = np.log(np.prod([counts.take(buckets[:size]) for buckets in block], axis=0)) / len(block) - level
            sums, width = np.concatenate([[0], np.cumsum(each)]), min(size, STRETCH)
            best = max(best, (sums[width:] - sums[:-width]).max() / width**0.5)
        return float(best)


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of `text` and `lang`; those with a null are ignored.

    The bits' classifiers weigh an n-gram by how much more frequent it is on one side than on
    the other, with the same say for each language. They all follow from one table of n-gram
    counts by language, which Spark sums up; the driver gets at most `BUCKETS` rows a language.
    """

    def count(rows):
        counts: dict[str, np.ndarray] = {}
        for text, lang in rows:
            own = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
            for buckets in _ngrams(text):
                own += np.bincount(buckets, minlength=BUCKETS)
        for lang, own in counts.items():
            for bucket in np.flatnonzero(own):
                yield lang, int(bucket), int(own[bucket])

    known = labelled.select("text", "lang").where("text is not null and lang is not null")
    counted = map_stream(known, "lang string, bucket int, n bigint", count)
    table = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    rates = np.full((len(languages), BUCKETS), 0.5)
    for k, lang in enumerate(languages):
        own = table[table["lang"] == lang]
        rates[k, own["bucket"]] += own["n"]
    counts = rates.copy()
    rates /= rates.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    side = lambda sign: np.stack([np.log(rates[codes[:, k] == sign].mean(axis=0)) for k in range(codes.shape[1])], axis=1)
    weights = side(1) - side(-1) if codes.shape[1] else np.zeros((BUCKETS, 0))
    return LanguageModel(languages, weights.astype(np.float32), codes, counts, (rates * np.log(rates)).sum(axis=1))


def identify(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text", clear: float = 0.6) -> DataFrame:
    """Predict the language of every row from its whole text.

    Returns the id, lang_pred, score (0 to 1) and ambiguous (a score below `clear`). Null text
    or text without a letter gives `und` with score 0, as does a model that saw no language.
    Other columns are ignored.
    """

    def predict(id_, text):
        lang, score = model.predict(text)
        yield id_, lang, score, score < clear

    id_type = docs.schema[id_column].dataType.simpleString()
    out = map_rows(docs.select(id_column, text_column), f"id {id_type}, lang_pred string, score double, ambiguous boolean", predict)
    return out.withColumnRenamed("id", id_column)


def least_fit(labelled: DataFrame, model: LanguageModel) -> float:
    """The limit under which a text is in no language: a little less than the worst fit among
    the rows of `text` and `lang` that `model` learned from."""

    def fit(text, lang):
        if has_letter(text):
            yield (model.fit(text, lang, learned=True),)

    known = labelled.select("text", "lang").where("text is not null and lang is not null")
    fits = map_rows(known, "fit double", fit)
    worst, spread = fits.agg(F.percentile_approx("fit", MISLABELLED, 100_000), F.stddev_pop("fit")).first()
    return float("-inf") if worst is None else worst - spread


def keep_identified(docs: DataFrame, model: LanguageModel, least: float = float("-inf"), text_column: str = "text") -> DataFrame:
    """The rows of `docs` that are in some language of the model, with all their columns.

    Left out are texts without a letter and those that fit their most likely language less than
    `least`. A model that saw no language can't tell and keeps all rows.
    """

    def identified(text):
        lang = model.predict(text)[0]
        return lang != UNDETERMINED and model.fit(text, lang) >= least

    return filter_texts(docs, text_column, identified) if model.languages else docs
