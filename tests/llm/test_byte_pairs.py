import os
import random

import pytest
import tiktoken

from ratingkit.llm import byte_pairs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


# Made-up texts that try the split pattern and the order of merges.
ODD = [
    None, "", " ", "  a  b \n\n c\t", "it's we'll I'd've 'tis", "<|endoftext|>", "aaaaaaaaaaaaa" * 50, "=" * 999 + " " * 77 + "x", "12 345,6.78e9 ½²",
    "naïve café 你好 こんにちは \U0001f600\U0001f1e9\U0001f1ea", "\x00\x1c\x1f \x85 　z", "࢏՘\U00010940\U000323b0a1", "a\r\n \r\n b",
]


def test_ids_are_those_of_tiktoken_and_decode_to_the_text(spark, ranks, monkeypatch):
    other = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    chance = random.Random(7)
    letters = "aabcdeehinorst  \n.,'12äßж中=-"
    texts = ODD + ["".join(chance.choices(letters, k=chance.randrange(300))) for _ in range(150)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, ids string")
    # Few known words, so that most are looked up by the joins.
    monkeypatch.setattr(byte_pairs, "KNOWN_WORDS", 20)
    pairs = byte_pairs.BytePairs(ranks)
    encoded = byte_pairs.encode(docs.union(docs.limit(3)), pairs)
    found = encoded.select("doc_id", "ids", pairs.decode(encoded["ids"]).alias("bytes")).collect()
    assert len(found) == len(texts) + 3
    for row in found:
        text = texts[row.doc_id] or ""
        assert row.ids == other.encode_ordinary(text)
        assert bytes(row.bytes) == text.encode()


def test_no_texts(spark, ranks):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.encode(docs, byte_pairs.BytePairs(ranks)).count() == 0


def test_vocabulary_with_a_token_that_no_merges_make(spark):
    ranks = {bytes([b]): b for b in range(256)} | {b"abc": 256}
    with pytest.raises(ValueError, match="abc"):
        byte_pairs.BytePairs(ranks)


def test_texts_are_not_shuffled(spark, ranks):
    docs = spark.createDataFrame([(k, f"word{k} and word{k}") for k in range(50)], "doc_id long, text string")
    plan = byte_pairs.encode(docs, byte_pairs.BytePairs(ranks))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan


def test_a_long_word_with_many_equal_pairs(ranks):
    for word in (b"abab" * 30, b"aaaaaaa", b"x", "中文中文中".encode()):
        parts = byte_pairs.merge(word, ranks)
        assert b"".join(parts) == word
        assert all(a + b not in ranks for a, b in zip(parts, parts[1:]))
