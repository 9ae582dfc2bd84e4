"""Web archives (WARC) compressed with Zstandard and a dictionary per file.

A file starts with a skippable frame that holds the dictionary. One frame per
record follows, so a reader can decode records one at a time. Pages with equal
payloads are stored once: the others become ``revisit`` records that name the
first one. Reading checks every record's header lines and lengths.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm.storage import stored
from corpusflow.session import new_dir, table_path

SKIPPABLE_FRAME = 0x184D2A5D
#: Dictionary size, and the records of a file and bytes of each that train it.
DICTIONARY_BYTES, SAMPLES, SAMPLE_BYTES = 32 << 10, 200, 8 << 10
#: Bytes read at a time, and decoded bytes handed on together.
READ_BYTES, BATCH_BYTES = 1 << 16, 1 << 20
#: Hexadecimal digits of a record id's number, the page's id modulo 2**64.
RECORD_ID = "<urn:uuid:00000000-0000-0000-{:04x}-{:012x}>"


class ArchiveError(ValueError):
    """An archive that breaks the format."""


def digest(payload: bytes) -> str:
    """SHA-1 in base32, as WARC headers write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page: int | None) -> str:
    """Name of a page's record; a page without an id gets a name of its own at random."""
    if page is None:
        return f"<urn:uuid:{uuid.uuid4()}>"
    number = page % 2**64
    return RECORD_ID.format(number >> 48, number & (1 << 48) - 1)


def page_of(name: str) -> int | None:
    if not name.startswith(RECORD_ID[:28]):
        return None
    number = int(name[len("<urn:uuid:00000000-0000-0000-"):-1].replace("-", ""), 16)
    return number - 2**64 if number >= 2**63 else number


def encode_record(page: int | None, url: str | None, payload: bytes, original: int | None) -> bytes:
    """One record; with ``original`` a revisit that leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if original is not None else payload)
    target = "".join(c if c.isprintable() else f"%{ord(c):02X}" for c in url or "about:blank")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}",
             f"WARC-Record-ID: {record_id(page)}", f"WARC-Target-URI: {target}",
             f"WARC-Payload-Digest: sha1:{digest(payload)}", "Content-Type: application/http; msgtype=response"]
    if original is not None:
        lines += [f"WARC-Refers-To: {record_id(original)}",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def decode_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """``headers, HTTP headers, payload`` of one record, names in lower case."""
    def headers(lines: list[bytes]) -> dict[str, str]:
        pairs = [line.decode().partition(":") for line in lines]
        if not all(colon for _, colon, _ in pairs):
            raise ArchiveError("a header line has no colon")
        return {name.strip().lower(): value.strip() for name, _, value in pairs}

    head, blank, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if not blank or not version.startswith(b"WARC/1."):
        raise ArchiveError("a record does not start with a WARC header")
    warc = headers(lines)
    length = int(warc.get("content-length", -1))
    if length < 0 or len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ArchiveError("a record's length differs from its Content-Length")
    head, blank, payload = rest[:length].partition(b"\r\n\r\n")
    if not blank:
        raise ArchiveError("a record holds no HTTP header")
    http = headers(head.split(b"\r\n")[1:])
    if warc["warc-type"] == "response" and (
            len(payload) != int(http["content-length"]) or "sha1:" + digest(payload) != warc["warc-payload-digest"]):
        raise ArchiveError("a payload differs from its stated length or digest")
    return warc, http, payload


def archive_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary trained on sample records; the samples' own text if they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES].ljust(8, b" ")


def read_frames(stream) -> Iterator[bytes]:
    """The decoded frames of an archive with a leading dictionary frame."""
    start = stream.read(8)
    if not start:
        return
    magic, size = struct.unpack("<II", start) if len(start) == 8 else (0, 0)
    content = stream.read(size)
    if magic != SKIPPABLE_FRAME or len(content) != size:
        raise ArchiveError("no dictionary frame at the start")
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
    frame, parts, rest = decompressor.decompressobj(), [], b""
    while chunk := rest or stream.read(READ_BYTES):
        parts.append(frame.decompress(chunk))
        rest = b""
        if frame.eof:
            yield b"".join(parts)
            rest, parts, frame = frame.unused_data, [], decompressor.decompressobj()
    if parts:
        raise ArchiveError("the last record is cut off")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one archive per partition below ``folder``; returns their ``path, records``.

    ``pages`` has ``page_id, url, payload`` (null: empty) and ``original``, the
    id of the page with the same payload or null. A repeated task writes files of
    new names, and only those of the successful one are returned.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for page, url, html, original in zip(*batch.columns):
                    yield encode_record(page.as_py(), url.as_py(), (html.as_py() or "").encode(), original.as_py())

        todo = records()
        first = list(islice(todo, SAMPLES))
        if not first:
            return
        system, base = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (
            fs.LocalFileSystem(), folder)
        system.create_dir(base, recursive=True)
        path = f"{base}/{uuid.uuid4().hex}.warc.zst"
        dictionary = archive_dictionary([r[:SAMPLE_BYTES] for r in first])
        compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        n = 0
        with system.open_output_stream(path) as out:
            out.write(struct.pack("<II", SKIPPABLE_FRAME, len(dictionary)) + dictionary)
            for group in (first, todo):
                for record in group:
                    out.write(compressor.compress(record))
                    n += 1
        yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{path.rpartition('/')[2]}", "records": n}])

    return pages.select("page_id", "url", "payload", "original").mapInArrow(run, "path string, records long")


def read_archives(paths: DataFrame) -> DataFrame:
    """The records of the archives in ``path``, streamed frame by frame.

    Returns ``page_id, record_type, refers_to, payload_bytes, payload_digest,
    payload``; a revisit has the length and digest of the full payload, which is null.
    """
    names = ["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            system, local = fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (
                fs.LocalFileSystem(), path)
            rows, held = [], 0
            with system.open_input_stream(local) as stream:
                for frame in read_frames(stream):
                    warc, http, payload = decode_record(frame)
                    original = warc.get("warc-refers-to")
                    rows.append((page_of(warc["warc-record-id"]), warc["warc-type"], original and page_of(original),
                                 int(http["content-length"]), warc["warc-payload-digest"].removeprefix("sha1:"),
                                 None if original else payload))
                    held += len(frame)
                    if held > BATCH_BYTES:
                        yield batch_of(rows)
                        rows, held = [], 0
            if rows:
                yield batch_of(rows)

    return paths.select("path").mapInArrow(
        run, "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, "
             "payload binary")


def with_originals(pages: DataFrame) -> DataFrame:
    """Add ``original``: the smallest ``page_id`` with an equal ``payload``, null on that page itself."""
    keyed = pages.withColumn("_same", F.sha2(F.coalesce("payload", F.lit("")), 256))
    first = keyed.groupBy("_same").agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    first = first.where("_n > 1").drop("_n")
    return keyed.join(first, "_same", "left").withColumn(
        "original", F.when(F.col("_first") < F.col("page_id"), F.col("_first"))).drop("_same", "_first")


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every crawled page to archives in the shared folder and return what reading them finds."""
    pages = spark.read.parquet(table_path(base_dir, "pages")).select("page_id", "url", F.col("html").alias("payload"))
    written = stored(write_archives(with_originals(pages), new_dir(spark, "archives")), "archive-paths")
    # A task for each archive: the table of paths is too small for Spark to spread it by itself.
    return read_archives(written.repartition(max(1, written.count()))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
