"""Round trips through chats and web archives."""

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from ratingkit.llm import reply_trees, web_archives


def test_branches_of_a_tree(spark):
    # Made-up messages; some hold the template's own control strings.
    rows = [
        (1, "r", None, "user", "hi <|im_end|>\n<\\|x", 0.0), (1, "a", "r", "assistant", "yes<", 3.0), (1, "b", "r", "assistant", "no", 1.0),
        (1, "c", "b", "user\n<|", "why", 9.0), (2, "s", "missing", None, None, None), (None, "t", None, "assistant", "<|im_start|>", 1.0),
    ]
    replies = spark.createDataFrame(rows, "tree int, node string, parent string, role string, text string, score double")
    chats = reply_trees.format_branches(replies, branches=5)
    read = chats.select("tree", "rank", reply_trees.read_turns(F.col("chat")).alias("turns"), reply_trees.read_trained(F.col("chat"), F.col("loss")).alias("trained"))
    found = {(r.tree, r.rank): ([tuple(t) for t in r.turns], r.trained) for r in read.collect()}
    top = ("user", "hi <|im_end|>\n<\\|x")
    assert found == {
        (1, 1): ([top, ("assistant", "no"), ("user\n<|", "why")], "no"), (1, 2): ([top, ("assistant", "yes<")], "yes<"),
        (2, 1): ([("", "")], ""), (None, 1): ([("assistant", "<|im_start|>")], "<|im_start|>"),
    }
    assert reply_trees.format_branches(replies).count() == 3
    assert reply_trees.format_branches(replies.limit(0)).count() == 0


def test_long_chain_and_cycle(spark):
    said = spark.range(300).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"), F.col("id").cast("string").alias("text"))
    chat = reply_trees.format_branches(reply_trees.chain(said)).select(reply_trees.read_turns(F.col("chat")).alias("turns")).first()
    assert [t.text for t in chat.turns] == [str(k) for k in range(300)]
    loop = spark.createDataFrame([(1, "a", "b"), (1, "b", "a")], "tree int, node string, parent string").selectExpr("*", "'' role", "'' text", "0D score")
    with pytest.raises(ValueError, match="cycle"):
        reply_trees.format_branches(loop)


@pytest.mark.parametrize("size", [1 << 25, 700])
def test_archives_read_back(spark, tmp_path, monkeypatch, size):
    monkeypatch.setattr(web_archives, "RANGE_SIZE", size)
    shared = "é" * 500
    pages = [(1, "http://a/ b\n", shared), (2, None, shared), (5, "http://c", shared), (3, "u", "short"), (4, "u", "short"), (6, "u", None), (None, "u", shared), (7, "u", "\r\n\r\nWARC/1.1" * 900)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit(0))
    files = web_archives.write_archives(frame, f"file://{tmp_path}/out").cache()
    found = web_archives.read_archives(files.select("path", "size")).collect()
    expected = []
    for k, _, html in pages:
        data = (html or "").encode()
        refers = "5" if k in (1, 2) else None
        expected.append((k and str(k), "revisit" if refers else "response", refers, hashlib.sha1(data).hexdigest(), len(data), None if refers else data))
    got = [(r.page_id, r.record_type, r.refers_to, r.payload_digest, r.payload_bytes, None if r.payload is None else bytes(r.payload)) for r in found]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert web_archives.read_archives(web_archives.archive_files(spark, f"file://{tmp_path}/out")).count() == len(pages)
    assert web_archives.write_archives(frame.limit(0), f"file://{tmp_path}/none").count() == 0


def test_ranges_pass_over_bytes_of_no_record(tmp_path):
    record = web_archives.encode_record(1, "u", b"x" * 50, "d", 50, None)
    path = tmp_path / "damaged.warc.gz"
    path.write_bytes(b"junk" + web_archives.MAGIC + b"??" + record + b"\x1f\x8b" + record + record[:40])
    assert len(list(web_archives.range_records(f"file://{path}", 0, 10_000))) == 2


def test_records_of_other_tools(spark, tmp_path):
    # Made-up records in the ways that other writers of archives lay them out.
    page = b"<p>hi</p>"
    digest = hashlib.sha1(page).digest()
    http = b"HTTP/1.1 200 OK\r\nServer:x\r\n\r\n"
    records = [
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 3\r\n\r\na:b\r\n\r\n",
        b"WARC/1.0\r\nWARC-Type: request\r\nContent-Length: 16\r\n\r\nGET / HTTP/1.1\r\n\r\n\r\n",
        b"WARC/1.0\r\nwarc-type:response\r\nWARC-Record-ID:<urn:uuid:1>\r\nWARC-Target-URI: http://a/\r\n b\r\nno field\r\ncontent-length: %d\r\n\r\n" % len(http + page) + http + page + b"\r\n\r\n",
        b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Record-ID: <urn:uuid:2>\r\nWARC-Refers-To: <urn:uuid:1>\r\nWARC-Payload-Digest: sha1:%s\r\nContent-Length: %d\r\n\r\n" % (base64.b32encode(digest), len(http)) + http + b"\r\n\r\n",
        b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Record-ID: <urn:uuid:3>\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
        b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: dns:a\r\nContent-Length: 4\r\n\r\n\xff\r\n1\r\n\r\n",
    ]
    path = tmp_path / "other.warc.gz"
    path.write_bytes(b"".join(map(gzip.compress, records)))
    found = web_archives.read_archives(web_archives.archive_files(spark, f"file://{path}")).collect()
    expected = [
        ("urn:uuid:1", "response", None, "http://a/ b", digest.hex(), 9, page), ("urn:uuid:2", "revisit", "urn:uuid:1", None, digest.hex(), None, None),
        ("urn:uuid:3", "revisit", None, None, None, None, None), (None, "response", None, "dns:a", hashlib.sha1(b"\xff\r\n1").hexdigest(), 4, b"\xff\r\n1"),
    ]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
