"""Write and read web archives (WARC 1.1, one gzip member per record).

Large archives are read in byte ranges. A task looks for the first gzip member in its range
that decodes to the start of a WARC record, and reads from there; it owns the records that
start inside the range and finishes the last one beyond it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.llm.arrow import map_rows, map_stream

MAGIC = b"\x1f\x8b\x08"
#: Bytes per file written, per range read and per read call.
FILE_SIZE, RANGE_SIZE, CHUNK = 1 << 28, 1 << 25, 1 << 18
#: Tasks that read at a time; further ranges share them.
MOST_TASKS = 10_000
#: A payload shorter than this is written again even if another page has the same.
LEAST_SHARED = 1000

_UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def _headers(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{k}: {v}" for k, v in fields.items() if v is not None)]
    return "\r\n".join([*lines, "", ""]).encode("utf-8", "surrogatepass")


def encode_record(page_id: object, url: str | None, payload: bytes | None, digest: str, size: int, refers_to: object) -> bytes:
    """A gzip member with a response, or a revisit if it refers to another page. A revisit has
    the response's HTTP headers, but not its payload."""
    revisit = refers_to is not None
    block = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": size})
    block += b"" if revisit else payload or b""
    head = _headers("WARC/1.1", {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": None if url is None else _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    })
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by name in lower case. A line without a colon goes on with the field before it
    if it starts with white space; others like it are passed over."""
    fields, last = {}, None
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        if line[:1] in (" ", "\t"):
            if last:
                fields[last] += f" {line.strip()}"
        elif colon:
            last = name.strip().lower()
            fields[last] = value.strip()
    return fields


def _number(text: str | None) -> int | None:
    return int(text) if text and text.isascii() and text.isdigit() else None


def _page(record_id: str | None) -> str | None:
    """The page id in a record id; the record id itself, without its brackets, if other tools made it."""
    return (record_id or "").removeprefix("<").removesuffix(">").removeprefix("urn:page:") or None


def _hex_digest(field: str | None) -> str | None:
    """A SHA-1 in lower-case hex, which most tools write in base 32. Null if there is none."""
    kind, _, digest = (field or "").partition(":")
    if kind.lower() != "sha1":
        return None
    if re.fullmatch("[A-Za-z2-7]{32}", digest):
        return base64.b32decode(digest.upper()).hex()
    return digest.lower() if re.fullmatch("[0-9A-Fa-f]{40}", digest) else None


def decode_record(record: bytes) -> tuple | None:
    """page_id, record_type, refers_to (ids as text), url, digest, payload size and payload; None for
    a record that is neither a response nor a revisit.

    What a revisit doesn't say of its payload is null. A response that isn't HTTP is all payload.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    kind = fields.get("warc-type", "").lower()
    if kind not in ("response", "revisit"):
        return None
    block = rest[: _number(fields.get("content-length"))]
    http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    names = _page(fields.get("warc-record-id")), kind, _page(fields.get("warc-refers-to")), fields.get("warc-target-uri")
    if kind == "revisit":
        return *names, _hex_digest(fields.get("warc-payload-digest")), _number(_fields(http).get("content-length")), None
    return *names, hashlib.sha1(payload).hexdigest(), len(payload), payload


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Write a record per row of `pages` to new files in `folder`, a URI that all executors
    can write to.

    Of pages with the same payload of `LEAST_SHARED` bytes or more, the one with the largest id
    is a response and the others revisit it. Null html is an empty payload; a row with a null id
    is always a response, as are all rows that repeat the largest id. Returns path and size of
    the files. A task that runs again writes other files, so read those listed here.
    """
    payload = F.encode(F.coalesce(F.col(html_column), F.lit("")), "utf-8")
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload")).withColumn("size", F.octet_length("payload"))
    shared = rows.where(F.col("size") >= LEAST_SHARED).groupBy("digest").agg(F.max("id").alias("original"), F.count("*").alias("n"))
    shared = shared.where("n > 1").select("digest", "original")
    refers_to = F.when(F.col("id") != F.col("original"), F.col("original"))
    records = rows.join(shared, "digest", "left").select("id", "url", F.when(refers_to.isNull(), F.col("payload")), "digest", "size", refers_to)

    def write(rows: Iterator[tuple]):
        store, root = fs.FileSystem.from_uri(folder)
        out, name, size = None, "", 0
        for row in rows:
            if out is None:
                store.create_dir(root, recursive=True)
                name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                out = store.open_output_stream(f"{root}/{name}", compression=None)
            size += out.write(encode_record(*row))
            if size >= FILE_SIZE:
                out.close()
                yield f"{folder}/{name}", size
                out = None
        if out is not None:
            out.close()
            yield f"{folder}/{name}", size

    return map_stream(records, "path string, size bigint", write)


def archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Path and size of all files in a folder of archives."""
    return spark.read.format("binaryFile").load(folder).select("path", F.col("length").alias("size"))


def read_archives(files: DataFrame) -> DataFrame:
    """The records of archives listed by `path` and `size`.

    Returns page_id, record_type, refers_to, url, payload_digest, payload_bytes and payload,
    one row per response or revisit; a revisit has the digest and size of the payload that it
    leaves out, if the archive says them. Records of other types, and bytes that belong to no
    record, are passed over.
    """
    starts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(RANGE_SIZE).cast("bigint")))
    ranges = files.select("path", starts.alias("start"))
    # The rows are few and small, but each stands for much to read: with a number given,
    # Spark doesn't put them together in one task.
    ranges = ranges.repartition(max(1, min(ranges.count(), MOST_TASKS)), "path", "start")
    schema = "page_id string, record_type string, refers_to string, url string, payload_digest string, payload_bytes bigint, payload binary"
    return map_rows(ranges, schema, lambda path, start: filter(None, map(decode_record, range_records(path, start, start + RANGE_SIZE))))


def range_records(path: str, start: int, end: int) -> Iterator[bytes]:
    """The unpacked records whose gzip members start in a byte range."""
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_file(name) as file:
        at, data = start, b""
        while at < end:
            if len(data) < len(MAGIC):
                file.seek(at)
                data = file.read(CHUNK)
                if len(data) < len(MAGIC):
                    return
            place = data.find(MAGIC)
            if place < 0:
                at, data = at + len(data) - len(MAGIC) + 1, b""
                continue
            at, data = at + place, data[place:]
            record, length = _member(file, at, data) if at < end else (None, 0)
            if record is None:
                at, data = at + 1, data[1:]
            else:
                at, data = at + length, data[length:]
                yield record


def _member(file, at: int, data: bytes) -> tuple[bytes | None, int]:
    """The content and length of the gzip member at `at`, of which `data` has been read; no
    content if it isn't a member with a WARC record."""
    unpack, parts, read = zlib.decompressobj(31), [], 0
    while True:
        try:
            parts.append(unpack.decompress(data))
        except zlib.error:
            return None, 0
        read += len(data)
        if len(parts) < 3 and not b"WARC/".startswith((b"".join(parts))[:5]):
            return None, 0
        if unpack.eof:
            record = b"".join(parts)
            return (record if record.startswith(b"WARC/") else None), read - len(unpack.unused_data)
        file.seek(at + read)
        data = file.read(CHUNK)
        if not data:
            return None, 0
