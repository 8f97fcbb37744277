"""Web archives (WARC) compressed record by record with a Zstandard dictionary of their own.

An archive starts with a skippable frame that holds the dictionary, built from the archive's first
records; every record follows as a frame of its own, so readers can start at any record.
"""

from __future__ import annotations

import base64
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetap.llm.tables import rows

#: Skippable frame that carries a dictionary in .warc.zst files.
DICTIONARY_MAGIC = 0x184D2A5D
#: Records and bytes from which an archive's dictionary is built, and its size.
SAMPLE_RECORDS, SAMPLE_BYTES, DICTIONARY_BYTES = 1000, 4 << 20, 64 << 10
#: Payloads below this size are always stored.
REVISIT_BYTES = 1000
#: Tasks over which the pages with one and the same payload are spread.
SPREAD = 64

_ARCHIVES = pa.schema([("archive", pa.string()), ("records", pa.int64())])
_RECORDS = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
])


def _record_id(page_id: int | None) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}').urn}>"


def record(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the response with the same one."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", _record_id(page_id)),
        ("WARC-Date", date),
        ("WARC-Target-URI", quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url is not None else None),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()),
        ("Page-Id", page_id),
        ("Payload-Length", len(payload)),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", len(block)),
    ]
    if refers_to is not None:
        fields += [
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            ("WARC-Refers-To", _record_id(refers_to)),
            ("Refers-To-Page-Id", refers_to),
        ]
    head = "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def build_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A trained dictionary, or the samples' last bytes where there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[-DICTIONARY_BYTES:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archive(records: Iterator[bytes], out) -> int:
    """Write records to a binary stream; returns their number. Holds only the dictionary's samples."""
    samples, size, count = [], 0, 0
    for item in records:
        samples.append(item)
        size += len(item)
        if len(samples) >= SAMPLE_RECORDS or size >= SAMPLE_BYTES:
            break
    dictionary = build_dictionary(samples)
    held = dictionary.as_bytes()
    out.write(struct.pack("<II", DICTIONARY_MAGIC, len(held)) + held)
    packer = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
    for part in (samples, records):
        for item in part:
            out.write(packer.compress(item))
            count += 1
    return count


def read_archive(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an archive, read as a stream."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive doesn't start with a dictionary")
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(source.read(size)))
    stream = io.BufferedReader(unpacker.stream_reader(source, read_across_frames=True), 1 << 20)
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"not a record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline()) != b"\r\n":
            name, _, value = line.decode().rstrip("\r\n").partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        stream.read(4)
        yield fields, block


def marked_revisits(pages: DataFrame) -> DataFrame:
    """Pages (page_id, url, payload) with `digest` and `refers_to`, the page whose equal payload is stored.

    Only digests that occur more than once are joined back, each `SPREAD` times, so that the copies
    of a common page meet theirs in many tasks.
    """
    pages = pages.withColumns({"digest": F.sha1("payload"), "refers_to": F.lit(None).cast("long")})
    large = F.length("payload") >= REVISIT_BYTES
    stored = pages.where(large).groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("copies"))
    stored = stored.where("copies > 1").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))).drop("copies")
    part = F.pmod(F.xxhash64("page_id", "url"), F.lit(SPREAD)).cast("int")
    found = pages.where(large).drop("refers_to").withColumn("part", part).join(stored, ["digest", "part"], "left")
    again = F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored"))
    return found.select("page_id", "url", "payload", "digest", again.alias("refers_to")).union(
        pages.where(~large).select("page_id", "url", "payload", "digest", "refers_to")
    )


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write one archive per partition into `folder` and return `archive`, its path, and `records`.

    `pages` has page_id, url and html; a null html is an empty payload. Of pages with equal payloads
    of at least `REVISIT_BYTES`, the one with the largest page_id is stored and the others refer to
    it; rows that repeat that page_id are stored too. Only archives of finished tasks are returned:
    a task that is run again writes a new file.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records():
            for batch in batches:
                for row in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "digest", "refers_to")), strict=True):
                    yield record(*(x.as_py() for x in row), date)

        found = records()
        first = next(found, None)
        if first is None:
            return
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name = f"pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:8]}.warc.zst"
        with store.open_output_stream(f"{path}/{name}") as out:
            count = write_archive((r for part in ([first], found) for r in part), out)
        yield rows(_ARCHIVES, [f"{folder}/{name}"], [count])

    marked = marked_revisits(pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")))
    return marked.mapInArrow(write, "archive string, records long").checkpoint()


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the archives named in column `archive`: page_id, url, record_type, refers_to,
    payload_bytes, payload_digest (hexadecimal SHA-1) and payload (null for revisits).

    Each archive is read by a task of its own; their number is counted first.
    """

    def number(text: str | None) -> int | None:
        return int(text) if text is not None else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                store, path = fs.FileSystem.from_uri(archive)
                held, size = [], 0
                with store.open_input_stream(path) as source:
                    for f, block in read_archive(source):
                        body = block.partition(b"\r\n\r\n")[2] if f["WARC-Type"] == "response" else None
                        digest = base64.b32decode(f["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                        held.append((number(f.get("Page-Id")), f.get("WARC-Target-URI"), f["WARC-Type"], number(f.get("Refers-To-Page-Id")), int(f["Payload-Length"]), digest, body))
                        size += len(block)
                        if size > 8 << 20:
                            yield rows(_RECORDS, *zip(*held, strict=True))
                            held, size = [], 0
                if held:
                    yield rows(_RECORDS, *zip(*held, strict=True))

    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    # A stated number of partitions is kept, while Spark would merge those of a few short paths into one.
    return archives.select("archive").repartitionByRange(max(1, archives.count()), "archive").mapInArrow(read, schema)
