"""Find personal data in texts: fixed patterns, joined by a semi-Markov random field.

The patterns give the spans whose form is certain. The random field scores whole candidate
segments of up to `LONGEST` tokens by features of the segment (its shape, its number of digits,
checks such as Luhn's, the word before it), and a dynamic program picks the best way to cut a
stretch of text into segments and kinds. It is trained on stretches that the patterns label,
plus secrets after a telling word, and adds spans that have no pattern.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.arrow import map_rows, replace_texts

#: The kinds with patterns, in the order in which spans are listed, then the learned one.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret")
#: Tokens in a segment at most.
LONGEST = 8

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SECRET = re.compile(r"(?i)\b(?:token|secret|password|api[_-]?key)\b[\s:=\"']{1,5}([0-9a-z+/_-]{16,})")
_TRIGGER = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"[^\W_]+(?:[.@%+_-]+[^\W_]+)*|[^\w\s]|_")


def luhn(digits: str) -> bool:
    doubled = (int(d) for d in digits[-2::-2])
    return (sum(int(d) for d in digits[::-2]) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _is_byte(digits: str) -> bool:
    value = digits.lstrip("0")
    return len(value) <= 3 and int(value or 0) <= 255


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of the local part, then `_DOMAIN`, from left to right; going from one @ to the
    next keeps the time in proportion to the text."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by kind, then start. Matches that fail their check
    (parts up to 255, number of digits, Luhn) are left out."""
    if not _TRIGGER.search(text):
        return []
    spans = [("email", *s) for s in _emails(text)]
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(_is_byte(p) for p in m[0].split("."))]
    spans += [("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return spans


def stretches(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of tokens near a digit or an @, as (start, end); elsewhere there is no candidate."""
    near, held = [], []
    last = -9
    for k, m in enumerate(_TOKEN.finditer(text)):
        held.append(m.span())
        if _TRIGGER.search(m[0]):
            if k - last > 9 and near:
                yield near
                near = []
            near += held[-min(len(held), 5, k - last) :] if near else held[-5:]
            last = k
        elif near and k - last <= 4:
            near.append(m.span())
        del held[:-5]
    if near:
        yield near


def segment_features(text: str, start: int, end: int) -> list[str]:
    """What the field knows of a segment."""
    own = text[start:end]
    digits = _digits(own)
    shape = re.sub(r"(.)\1+", r"\1", re.sub(r"[^\W\d_]", "a", re.sub(r"\d", "9", own[:60])))
    before = re.findall(r"\w+", text[max(0, start - 24) : start])
    parts = own.split(".")
    return [
        "bias",
        f"digits {min(len(digits), 20)}",
        f"shape {shape}" if len(own) < 24 or " " in own or not own.isalnum() else "shape long",
        f"length {min(6, len(own).bit_length())} mixed {bool(digits) and own.isalnum() and not own.isdigit()}",
        f"luhn {len(digits) >= 13 and luhn(digits)}",
        f"ip {len(parts) == 4 and all(p.isdecimal() and _is_byte(p) for p in parts)}",
        f"after {before[-1].lower() if before else ''}",
    ]


class SpanField:
    """The weights of features by kind, and what follows from them. A token outside any
    segment has score 0."""

    def __init__(self, weights: dict[tuple[str, str], float]):
        self.weights = weights

    def segments(self, text: str, tokens: list[tuple[int, int]]) -> list[tuple[int, int, list[str]]]:
        """Candidates as (first token, token after the last, features)."""
        out = []
        for i, (start, _) in enumerate(tokens):
            for j in range(i + 1, min(i + LONGEST, len(tokens)) + 1):
                end = tokens[j - 1][1]
                if end - start > 100 + LONGEST and j > i + 1:
                    break
                if _TRIGGER.search(text, start, end):
                    out.append((i, j, segment_features(text, start, end)))
        return out

    def score(self, kind: str, features: list[str]) -> float:
        return sum(self.weights.get((kind, f), 0.0) for f in features)

    def best(self, text: str, tokens: list[tuple[int, int]]) -> list[tuple[str, int, int]]:
        """The most likely segments of a stretch."""
        ends = defaultdict(list)
        for i, j, features in self.segments(text, tokens):
            top = max((self.score(kind, features), kind) for kind in KINDS)
            if top[0] > 0:
                ends[j].append((i, *top))
        total, back = [0.0], [None]
        for j in range(1, len(tokens) + 1):
            value, link = total[j - 1], None
            for i, score, kind in ends[j]:
                if total[i] + score > value:
                    value, link = total[i] + score, (i, kind)
            total.append(value)
            back.append(link)
        found, j = [], len(tokens)
        while j:
            if back[j]:
                i, kind = back[j]
                found.append((kind, tokens[i][0], tokens[j - 1][1]))
                j = i
            else:
                j -= 1
        return found[::-1]

    def expected(self, segments: list, n: int) -> Iterator[tuple[str, list[str], float]]:
        """The probability of each kind for each segment, by the forward-backward algorithm."""
        scored = [(i, j, kind, f, self.score(kind, f)) for i, j, f in segments for kind in KINDS]
        by_end, by_start = defaultdict(list), defaultdict(list)
        for s in scored:
            by_end[s[1]].append(s)
            by_start[s[0]].append(s)
        before, after = np.zeros(n + 1), np.zeros(n + 1)
        for j in range(1, n + 1):
            before[j] = np.logaddexp.reduce([before[j - 1], *(before[s[0]] + s[4] for s in by_end[j])])
        for i in range(n - 1, -1, -1):
            after[i] = np.logaddexp.reduce([after[i + 1], *(after[s[1]] + s[4] for s in by_start[i])])
        for i, j, kind, features, score in scored:
            yield kind, features, math.exp(before[i] + score + after[j] - before[n])


def fit(texts: list[str], epochs: int = 6, rate: float = 0.3, decay: float = 1e-3, most: int = 600) -> SpanField:
    """Maximum likelihood on up to `most` stretches of the texts, labelled by the patterns."""
    examples = []
    for text in texts:
        labels = {(a, b): kind for kind, a, b in base_spans(text)} | {m.span(1): "secret" for m in _SECRET.finditer(text)}
        for tokens in stretches(text):
            if len(examples) < most and len(tokens) <= 40:
                segments = SpanField({}).segments(text, tokens)
                gold = [(labels[key], f) for i, j, f in segments if (key := (tokens[i][0], tokens[j - 1][1])) in labels]
                examples.append((segments, len(tokens), gold))
    weights: dict[tuple[str, str], float] = defaultdict(float)
    seen: dict[tuple[str, str], float] = defaultdict(lambda: 1e-2)
    field = SpanField(weights)
    for _ in range(epochs):
        for segments, n, gold in examples:
            slope: dict[tuple[str, str], float] = defaultdict(float)
            for kind, features in gold:
                for f in features:
                    slope[kind, f] += 1
            for kind, features, p in field.expected(segments, n):
                if p > 1e-4:
                    for f in features:
                        slope[kind, f] -= p
            for key, s in slope.items():
                s -= decay * weights[key]
                seen[key] += s * s
                weights[key] += rate * s / seen[key] ** 0.5
    return SpanField(dict(weights))


def train(docs: DataFrame, text_column: str = "text", most_rows: int = 400) -> SpanField:
    """Learn from at most `most_rows` texts that hold a digit or an @: of those whose hashes
    leave the same remainder, the one with the least hash. Without such texts, the field finds
    nothing."""
    texts = docs.select(F.col(text_column).alias("text")).where(F.col("text").rlike("[0-9@]"))
    # Only the surroundings of the first digits are needed; this bounds what the driver holds.
    part = F.substring("text", F.greatest(F.lit(1), F.regexp_instr("text", F.lit("[0-9@]")) - 500), 2000)
    hashed = texts.select(F.xxhash64("text").alias("h"), part.alias("part"))
    least = hashed.groupBy(F.pmod("h", F.lit(most_rows)).alias("slot")).agg(F.min(F.struct("h", "part")).alias("least"))
    return fit([r.part for r in sorted(least.select("slot", "least.part").collect())])


def all_spans(text: str, field: SpanField) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """The patterns' spans, and those with the field's added where they overlap no other."""
    base = base_spans(text)
    if not _TRIGGER.search(text):
        return base, base
    taken = sorted((a, b) for _, a, b in base)
    found = [s for tokens in stretches(text) for s in field.best(text, tokens)]
    added, k = [], 0
    for kind, a, b in sorted(set(found), key=lambda s: s[1:]):
        while k < len(taken) and taken[k][1] <= a:
            k += 1
        if (k == len(taken) or taken[k][0] >= b) and (not added or added[-1][2] <= a):
            added.append((kind, a, b))
    return base, sorted(base + added, key=lambda s: (KINDS.index(s[0]), *s[1:]))


def describe(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)


def find_personal_data(docs: DataFrame, field: SpanField, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Personal data in the whole text of every row.

    Returns the id, `base` (the patterns' spans) and `spans` (all spans), each as
    kind:start:end, comma-joined, in code points with the end exclusive. Null text counts as
    empty. Other columns are ignored.
    """

    def find(id_, text):
        base, spans = all_spans(text or "", field)
        yield id_, describe(base), describe(spans)

    id_type = docs.schema[id_column].dataType.simpleString()
    return map_rows(docs.select(id_column, text_column), f"id {id_type}, base string, spans string", find).withColumnRenamed("id", id_column)


def redact(text: str | None, field: SpanField) -> str | None:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans,
    the first and longest names the whole."""
    if text is None:
        return None
    out, at = [], 0
    for kind, a, b in sorted(all_spans(text, field)[1], key=lambda s: (s[1], -s[2])):
        if a >= at:
            out += [text[at:a], f"<{kind}>"]
        at = max(at, b)
    return "".join([*out, text[at:]])


def redact_documents(docs: DataFrame, field: SpanField, text_column: str = "text") -> DataFrame:
    """`docs` with all columns, personal data in the text replaced by placeholders."""
    return replace_texts(docs, text_column, lambda text: redact(text, field))
