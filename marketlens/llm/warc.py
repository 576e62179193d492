"""Web archives (WARC 1.1) with one Zstandard frame for each record and a shared dictionary.

Each archive begins with a skippable frame that holds the dictionary, as the
``.warc.zst`` format has it, so a file can be read without any other.  A page whose
payload another page has too becomes a revisit record that points to that page.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.words import bound_batches
from marketlens.session import Staged

#: Marks the skippable frame that holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
#: Records, and characters of each, from which the dictionary is built.
SAMPLE = (1000, 8192)
FILE_BYTES = 1 << 30
LEVEL = 3
_CHUNK = 1 << 18

FILES = "file string, records long, bytes long"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def train_dictionary(pages: DataFrame, html_col: str = "html") -> bytes:
    """A dictionary built from a bounded sample of payloads; empty if they are too few to tell."""
    count, characters = SAMPLE
    content = F.xxhash64(html_col)
    pages = pages.where(F.length(html_col) > 0)
    # Only hashes are sorted, so what reaches one place does not grow with the payloads.
    last = pages.select(content.alias("k")).distinct().orderBy("k").limit(count).agg(F.max("k")).first()[0]
    rows = (pages.where(content <= F.lit(last)).groupBy(content.alias("k"))
            .agg(F.first(F.substring(html_col, 1, characters)).alias("start")).orderBy("k").collect())
    samples = [_http_head(len(r.start)) + r.start.encode() for r in rows]
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 8)
    try:
        return zstandard.train_dictionary(size, samples, level=LEVEL).as_bytes() if len(samples) > 8 else b""
    except zstandard.ZstdError:
        return b""


def _http_head(length: int) -> bytes:
    return f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
            revisit: bool, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP head, with the payload's length, and no payload."""
    fields = [("WARC-Type", "revisit" if revisit else "response"),
              ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"), ("WARC-Date", date),
              ("WARC-Payload-Digest", f"sha1:{digest}")]
    if url is not None:
        # Control and non-ASCII characters, blanks and % itself are escaped, so that any text reads back.
        fields.append(("WARC-Target-URI", quote(url, safe=":/?#[]@!$&'()*+,;=~")))
    if revisit:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                   ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    block = _http_head(len(payload)) + (b"" if revisit else payload)
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Archive every page under ``folder`` (shared by the cluster); returns the files written.

    Of pages with equal payloads of at least ``least_bytes``, the one with the smallest
    id is the response and the others revisit it.  NULL payloads count as empty.  A row
    that repeats the smallest id is a response too, as is a row whose equals all lack an
    id; a row without an id revisits a page that has one.  Each task writes files of its
    own name and reports them when they are complete, so what a lost task leaves behind
    is never read.
    """
    spark = bound_batches(pages).sparkSession
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    repeated = (rows.where(F.length("payload") >= least_bytes).groupBy("sha1")
                .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    dictionary = spark.sparkContext.broadcast(train_dictionary(pages, html_col))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = _Files(folder, dictionary.value)
        for batch in batches:
            for r in batch.to_pylist():
                digest = base64.b32encode(bytes.fromhex(r["sha1"])).decode()
                revisit = r["first_id"] is not None and r["first_id"] != r["page_id"]
                files.add(_record(r["page_id"], r["url"], r["payload"], digest, r["first_id"], revisit, date))
        done = files.close()
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done) if done else ([], [], []),
                                                               (pa.string(), pa.int64(), pa.int64()))],
                              ["file", "records", "bytes"])

    return Staged(rows.join(repeated, "sha1", "left").mapInArrow(write, FILES), "archives").df


class _Files:
    """The archives of one task, a new one whenever the last has reached its size."""

    def __init__(self, folder: str, dictionary: bytes):
        self.fs, self.folder = pyarrow.fs.FileSystem.from_uri(folder)
        self.head = struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary if dictionary else b""
        own = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
        self.compressor = zstandard.ZstdCompressor(level=LEVEL, write_checksum=True, **own)
        self.done: list[tuple[str, int, int]] = []
        self.out = None

    def add(self, record: bytes) -> None:
        if self.out is None:
            context = TaskContext.get()
            name = f"{context.partitionId() if context else 0:05d}-{uuid.uuid4().hex}.warc.zst"
            self.fs.create_dir(self.folder, recursive=True)
            self.name, self.records = f"{self.folder}/{name}", 0
            self.out = self.fs.open_output_stream(self.name, compression=None)
            self.out.write(self.head)
        self.out.write(self.compressor.compress(record))
        self.records += 1
        if self.out.tell() >= FILE_BYTES:
            self.close()

    def close(self) -> list[tuple[str, int, int]]:
        if self.out is not None:
            size = self.out.tell()
            self.out.close()
            self.done.append((self.name.rpartition("/")[2], self.records, size))
            self.out = None
        return self.done


def records(stream) -> Iterator[bytes]:
    """The records of one archive, unpacked one at a time."""
    data = stream.read(_CHUNK)
    decompressor = zstandard.ZstdDecompressor()
    if len(data) >= 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_FRAME:
        end = 8 + struct.unpack("<I", data[4:8])[0]
        while len(data) < end:
            data += stream.read(_CHUNK)
        decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8:end]))
        data = data[end:]
    while data or (data := stream.read(_CHUNK)):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not data and not (data := stream.read(_CHUNK)):
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data
        yield b"".join(parts)


_PAGE = re.compile(r"<urn:page:(-?\d*)>")


def parse_record(record: bytes) -> dict:
    """The fields of a record written by this module; checks lengths and the payload's digest."""
    from urllib.parse import unquote

    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != length or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    url, page = fields.get("WARC-Target-URI"), _PAGE.match(fields["WARC-Record-ID"])[1]
    return {"page_id": int(page) if page else None, "url": None if url is None else unquote(url),
            "payload_bytes": length, "payload_digest": digest, "record_type": fields["WARC-Type"],
            "refers_to": int(_PAGE.match(fields["WARC-Refers-To"])[1]) if revisit else None,
            "payload": None if revisit else payload}


def read_archives(spark: SparkSession, files: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives ``files`` of ``folder``; a revisit has no payload of its own.

    Without ``payloads`` they are checked, but not returned.
    """
    schema = RECORDS if payloads else RECORDS.removesuffix(", payload binary")
    types = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                       ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                       *([("payload", pa.binary())] if payloads else [])])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = pyarrow.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, size = [], 0
                with fs.open_input_stream(f"{base}/{name}", compression=None) as stream:
                    for record in records(stream):
                        row = parse_record(record)
                        rows.append({k: row[k] for k in types.names})
                        size += len(record) if payloads else 100
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, types)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, types)

    return files.select("file").repartition("file").mapInArrow(read, schema)
