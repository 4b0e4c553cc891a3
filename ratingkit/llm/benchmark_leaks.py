"""Find benchmark items inside documents, with up to a given share of edits.

A copy of an item with at most e edits keeps at least one of any e + 1 pieces of the item
unchanged. One pass with an Aho-Corasick automaton finds all pieces in a text; around each
hit, Myers' bit-parallel algorithm computes the least edit distance between the item and any
stretch of the text. Short items count only as they are, from word to word.
"""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.arrow import filter_texts, map_rows

#: Share of an item's characters that may be inserted, deleted or replaced.
EDITS = 0.08
#: An item of a smaller `extent` says too little to count as a leak.
LEAST_EXTENT = 8
#: An item of a smaller `extent` and fewer words may not be edited.
EDITED_EXTENT, EDITED_WORDS = 25, 5
#: Characters of items that are searched for in one pass; more items take more passes.
PASS_SIZE = 4_000_000
#: Length of the substrings that must mostly be near a hit before the distance is computed.
GRAM = 4

_GAPS = re.compile(r"[\W_]+")
#: Scripts without spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def normalize(text: str | None) -> str:
    """Words in lower case, with one space between them."""
    return _GAPS.sub(" ", (text or "").lower()).strip()


def extent(text: str) -> int:
    """Characters of a text; those of scripts without spaces say more and count twice."""
    return len(text) + len(_UNSPACED.findall(text))


def _between_words(text: str, at: int) -> bool:
    """Whether a word may begin or end at a place in a normalized text."""
    sides = text[max(0, at - 1) : at + 1]
    return at in (0, len(text)) or " " in sides or bool(_UNSPACED.search(sides))


class Item:
    """One benchmark text, ready for Myers' algorithm."""

    def __init__(self, text: str, edits: float = EDITS):
        self.text = text
        self.short = extent(text) < EDITED_EXTENT and len(text.split()) < EDITED_WORDS
        self.budget = 0 if self.short else int(edits * len(text))
        self.grams = [text[k : k + GRAM] for k in range(len(text) - GRAM + 1)]
        self.masks: dict[str, int] = defaultdict(int)
        for k, c in enumerate(text):
            self.masks[c] |= 1 << k

    def pieces(self) -> list[tuple[int, str]]:
        """The item cut into budget + 1 parts of about the same length, with their places."""
        cuts = [len(self.text) * k // (self.budget + 1) for k in range(self.budget + 2)]
        return [(a, self.text[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]

    def distance(self, window: str) -> int:
        """Least edit distance to any stretch of `window`; the item's length if none is near."""
        if self.text in window:
            return 0
        size = len(self.text)
        # An edit changes at most GRAM of the item's substrings of that length.
        there = {window[k : k + GRAM] for k in range(len(window) - GRAM + 1)}
        if sum(g not in there for g in self.grams) > GRAM * self.budget:
            return size
        ones, top = (1 << size) - 1, 1 << (size - 1)
        up, down, score, best = ones, 0, size, size
        masks = self.masks
        for c in window:
            equal = masks.get(c, 0)
            vertical = equal | down
            horizontal = (((equal & up) + up) ^ up) | equal
            more, less = (down | ~(horizontal | up)) & ones, up & horizontal
            if more & top:
                score += 1
            elif less & top:
                score -= 1
                best = min(best, score)
            more, less = (more << 1) & ones, (less << 1) & ones
            up, down = (less | ~(vertical | more)) & ones, more & vertical
        return best


class Finder:
    """All items of one pass."""

    def __init__(self, items: list[tuple], edits: float = EDITS):
        self.items = [(key, Item(text, edits)) for key, text in items]
        places = defaultdict(list)
        for k, (_, item) in enumerate(self.items):
            for place, piece in item.pieces():
                places[piece].append((k, place))
        # Only this search needs the package, which may be missing where other operators run.
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for piece, where in places.items():
            self.automaton.add_word(piece, (len(piece), where))
        self.automaton.make_automaton()

    def find(self, text: str | None) -> dict:
        """Least distance of each item within its budget, by the item's key."""
        text, tried, found = normalize(text), set(), {}
        for end, (length, where) in self.automaton.iter(text):
            for k, place in where:
                key, item = self.items[k]
                if item.short:
                    if _between_words(text, end + 1 - length) and _between_words(text, end + 1):
                        found[key] = 0
                    continue
                slot = (end + 1 - length - place) // 64
                if (k, slot) in tried or found.get(key) == 0:
                    continue
                tried.add((k, slot))
                start = slot * 64 - item.budget
                distance = item.distance(text[max(0, start) : start + 64 + len(item.text) + 2 * item.budget])
                if distance <= item.budget:
                    found[key] = min(distance, found.get(key, distance))
        return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, edits: float = EDITS, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """Documents that hold a benchmark item's `text`, whole but for `edits` of its characters.

    Case, punctuation and spacing don't matter. Returns the document's id, the item's id and
    the edit distance, one row per pair; repeated ids give their rows' least distances. Items
    of an extent under `LEAST_EXTENT`, null texts and documents without a match give no row.
    Short items must stand there without edits, as whole words. Other columns are ignored.
    """
    finders = _finders(benchmark, edits, item_column)
    types = [docs.schema[id_column].dataType.simpleString(), benchmark.schema[item_column].dataType.simpleString()]
    schema = f"id {types[0]}, item {types[1]}, distance int"
    found = docs.sparkSession.createDataFrame([], schema)
    for finder in finders:
        search = lambda id_, text, finder=finder: ((id_, key, distance) for key, distance in finder(text).items())
        found = found.union(map_rows(docs.select(id_column, text_column), schema, search))
    return found.groupBy(F.col("id").alias(id_column), F.col("item").alias(item_column)).agg(F.min("distance").alias("distance"))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, edits: float = EDITS, text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """The rows of `docs` in which `find_leaks` finds nothing, with all their columns."""
    for finder in _finders(benchmark, edits, item_column):
        docs = filter_texts(docs, text_column, lambda text, finder=finder: not finder(text))
    return docs


def _finders(benchmark: DataFrame, edits: float, item_column: str) -> list[_Once]:
    """One for each pass; together they have all items."""
    items = benchmark.select(F.col(item_column).alias("item"), F.col("text").alias("text")).where("text is not null").distinct()
    passes = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_SIZE
    finders = []
    for k in range(passes):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).collect()
        finders.append(_Once([(r.item, text) for r in own if extent(text := normalize(r.text)) >= LEAST_EXTENT], edits))
    return finders


class _Once:
    """Builds the automaton in the task that first needs it: it is larger than its items."""

    def __init__(self, items: list[tuple], edits: float):
        self.items, self.edits, self.finder = items, edits, None

    def __call__(self, text: str | None) -> dict:
        if not self.items:
            return {}
        if self.finder is None:
            self.finder = Finder(self.items, self.edits)
        return self.finder.find(text)
