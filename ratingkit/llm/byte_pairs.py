"""Byte-level BPE: texts to token ids and back.

1. The words that repeat in a corpus are counted, each partition adding up its own first.
2. The most frequent are folded once, by Spark's higher-order functions: a round joins the adjacent
   tokens that a literal map of merges ranks first, wherever they stand in the word.
3. Every task knows their ids. It merges the other words where they stand, so texts are never
   shuffled. Then the ids of a text's words are put together.
"""

from __future__ import annotations

import base64
import json
import re
from array import array
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.arrow import map_stream

#: Letters and numbers of Unicode 17, which tokenizers that stand at Unicode 16 take for signs.
LATER_LETTERS = """
558-558 58B-58C 88F-88F C5C-C5C CDC-CDC 208F-208F 209D-209F A7CE-A7CF A7D2-A7D2 A7D4-A7D4 A7DD-A7DD A7E2-A7E2 A7F1-A7F1
AB6C-AB6D 107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A-11B0A 11DB0-11DDB 11DF1-11DF1 16EA0-16EB8 16EBB-16ED3
16FF2-16FF3 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168-1B168 1D6A6-1D6A6
1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF
2B73A-2B73F 2B81E-2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
LATER_NUMBERS = "11DE0-11DE9 1246F-1246F 12475-1247F 12550-12686 16FF4-16FF6"


def _ranges(listed: str) -> str:
    return "".join("-".join(chr(int(end, 16)) for end in ends.split("-")) for ends in listed.split())


_LETTER, _NUMBER = rf"[\p{{L}}--[{_ranges(LATER_LETTERS)}]]", rf"[\p{{N}}--[{_ranges(LATER_NUMBERS)}]]"
_SIGN = rf"[[^\s\p{{L}}\p{{N}}]||[{_ranges(LATER_LETTERS + LATER_NUMBERS)}]]"
#: Contractions, and runs of letters, of numbers or of other signs with a space before them, and white space.
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?{_LETTER}+| ?{_NUMBER}+| ?{_SIGN}+|\s+(?!\S)|\s+", regex.V1)
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The same with no difference between letters, numbers and signs: no word goes across the pieces.
PIECES = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

#: Frequent words that every task knows, and the longest of them in characters.
KNOWN_WORDS, KNOWN_LENGTH = 200_000, 40
#: Distinct pieces that a task holds at once.
HELD = 500_000
#: In a word that is being merged, each token is the one character with this number plus its id.
FIRST_TOKEN = 0x10000
#: More than the number of tokens in any vocabulary, so that pairs of ids and ids are told apart.
PAIRS = 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a vocabulary file, one per line: the bytes in base 64, a space and the id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(word: bytes, ranks: dict[bytes, int], below: int = PAIRS) -> list[bytes]:
    """The parts of a word after all merges that rank before `below`, the best ranked first."""
    parts = [word[k : k + 1] for k in range(len(word))]
    while len(parts) > 1:
        found = [ranks.get(a + b, PAIRS) for a, b in zip(parts, parts[1:])]
        least = min(found)
        if least >= below:
            break
        at = found.index(least)
        if found.count(least) == 1:
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            continue
        joined = parts[:at]
        while at < len(parts):
            pair = at < len(found) and found[at] == least
            joined.append(parts[at] + parts[at + 1] if pair else parts[at])
            at += 2 if pair else 1
        parts = joined
    return parts


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _constant(value: list, kind: str) -> Column:
    """A literal of a nested type, which Spark reads once when it plans."""
    return F.from_json(F.lit(json.dumps(value)), kind)


class BytePairs:
    """Column expressions for one vocabulary. Every byte must be a token, and every other token
    must come from merging two that rank before it."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        tokens = {rank: token for token, rank in ranks.items()}
        texts = [tokens.get(k, b"").decode("ISO-8859-1") for k in range(max(tokens) + 1)]
        self._texts = _constant(texts, "array<string>")
        self._bytes = _constant([chr(FIRST_TOKEN + ranks[bytes([b])]) for b in range(256)], "array<string>")
        self._chars = _constant([chr(FIRST_TOKEN + k) for k in range(len(texts))], "array<string>")
        merges = [[] for _ in range(len(ranks))]
        for token, rank in ranks.items():
            parts = merge(token, ranks, rank)
            if len(parts) == 2:
                pair = (ranks[parts[0]] + 1) * PAIRS + ranks[parts[1]]
                merges[pair % len(merges)] += [pair, rank]
            elif len(parts) > 2:
                raise ValueError(f"no merges of better ranks make the token {token!r}")
        self._merges, self._buckets = _constant(merges, "array<array<bigint>>"), len(merges)

    def fold(self, word: Column) -> Column:
        """The token ids of a word in UTF-8, from its bytes by ranked merges."""
        letters = F.split(F.decode(word, "ISO-8859-1"), "")
        start = F.array_join(F.transform(letters, lambda c: F.get(self._bytes, F.ascii(c))), "")
        first = F.struct(start.alias("word"), F.lit(True).alias("more"))
        last = F.aggregate(F.sequence(F.lit(1), F.octet_length(word)), first, lambda at, _: F.when(at["more"], self._round(at["word"])).otherwise(at))
        return F.transform(F.split(last["word"], ""), lambda c: F.ascii(c) - FIRST_TOKEN)

    def decode(self, ids: Column) -> Column:
        """The bytes that the tokens stand for. An id that is not in the vocabulary stands for none."""
        pieces = F.transform(ids, lambda token: F.get(self._texts, token))
        return F.encode(F.array_join(pieces, ""), "ISO-8859-1")

    def _round(self, word: Column) -> Column:
        """Join the best ranked pair of adjacent tokens wherever it occurs, from left to right."""

        def merge(ids: Column, ranks: Column) -> Column:
            least = F.array_min(ranks)
            at = F.array_position(ranks, least).cast("int")
            pair = F.concat(self._char(F.get(ids, at - 1)), self._char(F.get(ids, at)))
            return F.when(least < PAIRS, F.struct(F.replace(word, pair, self._char(least)).alias("word"), F.lit(True).alias("more")))

        ids = F.transform(F.split(word, ""), lambda c: (F.ascii(c) - FIRST_TOKEN).cast("bigint"))
        merged = _let(ids, lambda ids: _let(F.transform(self._pairs(ids), self._rank), lambda ranks: merge(ids, ranks)))
        return F.coalesce(merged, F.struct(word.alias("word"), F.lit(False).alias("more")))

    def _char(self, token: Column) -> Column:
        return F.get(self._chars, token.cast("int"))

    def _pairs(self, ids: Column) -> Column:
        """Each token with the next one, as one number; null for the last."""
        return F.transform(ids, lambda one, k: (one + 1) * PAIRS + F.get(ids, k + 1))

    def _rank(self, pair: Column) -> Column:
        """The id of the merged token; null or a number from PAIRS on if there is none."""
        bucket = F.get(self._merges, (pair % self._buckets).cast("int"))
        return F.get(bucket, F.array_position(bucket, pair).cast("int"))


def split(text: str) -> list[str]:
    """The words of a text, each of which is encoded by itself. Joined they give the text."""
    return WORDS.findall(text)


def _count(texts: Iterator[tuple]) -> Iterator[tuple]:
    """The words that repeat in the texts, with a number of occurrences. A word may come more than once."""

    def words() -> Iterator[tuple]:
        total = Counter()
        for piece, n in pieces.items():
            for word in split(piece):
                total[word] += n
        yield from ((word, n) for word, n in total.items() if n > 1 and len(word) <= KNOWN_LENGTH)

    pieces = Counter()
    for (text,) in texts:
        pieces.update(PIECES.findall(text or ""))
        if len(pieces) > HELD:
            yield from words()
            pieces.clear()
    yield from words()


class _Encoder:
    """Puts the ids of texts together, as bytes of 32-bit numbers, from those of their words."""

    def __init__(self, known: dict[str, bytes], ranks: dict[bytes, int]):
        self.known, self.ranks, self.pieces = known, ranks, {}

    def encode(self, text: str) -> bytes:
        out = []
        for piece in PIECES.findall(text):
            ids = self.pieces.get(piece)
            if ids is None:
                ids = b"".join([self.known.get(word) or self._merged(word) for word in split(piece)])
                self._keep(piece, ids)
            out.append(ids)
        return b"".join(out)

    def _merged(self, word: str) -> bytes:
        return array("i", [self.ranks[part] for part in merge(word.encode(), self.ranks)]).tobytes()

    def _keep(self, piece: str, ids: bytes) -> None:
        if len(self.pieces) >= HELD:
            self.pieces.clear()
        self.pieces[piece] = ids


def encode(docs: DataFrame, pairs: BytePairs, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The token ids of each text: one row per row of `docs` with the id and `ids`.

    Null text counts as empty and has no ids. A word of any length is encoded as a whole. Text that
    looks like a special token is ordinary text. Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    words = map_stream(texts.select("text"), "word string, n bigint", _count).groupBy("word").agg(F.sum("n").alias("n"))
    frequent = words.orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).repartition("word")
    folded = frequent.select("word", pairs.fold(F.col("word").cast("binary")).alias("ids"))
    known = {word: array("i", ids).tobytes() for word, ids in folded.collect()}
    shared = docs.sparkSession.sparkContext.broadcast((known, pairs.ranks))
    id_type = texts.schema["id"].dataType.simpleString()

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(*shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                ids, part = batch.slice(at, 500).columns
                found = [encoder.encode(text.as_py() or "") for text in part]
                ends = np.cumsum([0, *(len(f) // 4 for f in found)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))
                yield pa.RecordBatch.from_arrays([ids, lists], ["id", "ids"])

    return texts.mapInArrow(put_together, f"id {id_type}, ids array<int>").withColumnRenamed("id", id_column)
