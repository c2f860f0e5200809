"""Dictionary-compressed WARC archives of web pages.

An archive starts with a skippable Zstandard frame that holds a dictionary
built from a sample of the archived pages; every record after it is a frame of
its own, compressed with that dictionary.  Of pages with equal payloads the
one with the smallest identifier is written as a response and the others as
revisits that refer to it.

Files are written and read through ``pyarrow.fs``, so the folder may be a
shared mount or any store that it supports.  A task that runs again writes a
new file; only files listed in the manifest, which is written last, count.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm.staging import staged
from draftlens.session import work_dir
from draftlens.sources.tables import read_table

SKIPPABLE = 0x184D2A5D
SAMPLE_PAGES = 1000
SAMPLE_CHARS = 8000
DICTIONARY_BYTES = 64 << 10
ARCHIVE_BYTES = 1 << 30
REVISIT_BYTES = 100
ARCHIVED_AT = "2026-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def page_dictionary(pages: DataFrame, id_col: str = "page_id", payload_col: str = "html") -> bytes:
    """A Zstandard dictionary trained on a piece of each of SAMPLE_PAGES pages at most, drawn by identifier hash.

    A piece starts anywhere in its page, at a place chosen by the page's hash.
    Too few or too uniform pages to train on give raw content instead; no pages
    give an empty dictionary.
    """
    payload = F.col(payload_col)
    starts = F.greatest(F.length(payload) - SAMPLE_CHARS + 1, F.lit(1))
    piece = F.substring(payload, (F.pmod(F.xxhash64(payload), starts) + 1).cast("int"), SAMPLE_CHARS)
    # Only hashes below the threshold are sorted: about twice the wanted number, however many tasks there are.
    share = min(1.0, 2 * SAMPLE_PAGES / max(1, pages.count()))
    drawn = pages.where(F.length(payload) > 0).withColumn("at", F.xxhash64(id_col, payload_col)).where(
        F.pmod("at", F.lit(1 << 40)) < int(share * (1 << 40))).select("at", piece.alias("sample")).orderBy(
        "at", "sample").limit(SAMPLE_PAGES).toArrow()
    samples = sorted({s.encode("utf-8") for s in drawn["sample"].to_pylist()})
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-DICTIONARY_BYTES:]


def record_id(page_id: int | None) -> str:
    """The record identifier of a page: its number inside a UUID; pages without one get a random UUID."""
    if page_id is None:
        return f"<urn:uuid:{uuid.uuid4()}>"
    return f"<urn:uuid:{uuid.UUID(int=page_id % (1 << 64))}>"


def page_of(identifier: str | None) -> int | None:
    """The page number inside a record identifier; None for random ones."""
    value = uuid.UUID(identifier.strip("<>")).int if identifier else 1 << 64
    return None if value >> 64 else value - (value >> 63 << 64)


def warc_record(page_id: int | None, url: str | None, payload: bytes, first: int | None) -> bytes:
    """A response record, or a revisit of page ``first``, which keeps the HTTP headers and leaves out the payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    revisit = first is not None
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", record_id(page_id)),
              ("WARC-Date", ARCHIVED_AT), ("WARC-Target-URI", " ".join((url or "about:blank").split())),
              ("WARC-Payload-Digest", f"sha256:{hashlib.sha256(payload).hexdigest()}"),
              *([("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", record_id(first))] if revisit else []),
              ("Content-Type", "application/http; msgtype=response"),
              ("Content-Length", str(len(http) + (0 if revisit else len(payload))))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return b"".join((head.encode("utf-8"), http, b"" if revisit else payload, b"\r\n\r\n"))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write every page into archives under ``folder``; returns the manifest (path, records).

    Null payloads are empty.  Payloads of at least REVISIT_BYTES that repeat
    are stored once.  Pages without an identifier are always responses, and no
    record refers to them.
    """
    dictionary = page_dictionary(pages, id_col, payload_col)
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    digested = pages.select(F.col(id_col).cast("long").alias("page"), F.col(url_col).cast("string").alias("url"),
                            payload.alias("payload"), F.unhex(F.sha2(payload, 256)).alias("digest"))
    repeated = staged(digested.where((F.octet_length("payload") >= REVISIT_BYTES) & F.col("page").isNotNull()).groupBy(
        "digest").agg(F.min("page").alias("first"), F.count("*").alias("pages")).where("pages > 1").drop("pages"),
        "repeated-pages")

    def compressor() -> zstandard.ZstdCompressor:
        return zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        pack, out, name, records = compressor(), None, "", 0
        for batch in batches:
            for page, url, payload, first in zip(*(batch.column(c) for c in ("page", "url", "payload", "first")),
                                                 strict=True):
                if out is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.zst"
                    out, records = store.open_output_stream(f"{base}/{name}"), 0
                    out.write(struct.pack("<II", SKIPPABLE, len(dictionary)) + dictionary)
                number, other = page.as_py(), first.as_py()
                out.write(pack.compress(warc_record(number, url.as_py(), payload.as_py(),
                                                    None if number is None or number == other else other)))
                records += 1
                if out.tell() >= archive_bytes:
                    out.close()
                    yield _listed(name, records)
                    out = None
        if out is not None:
            out.close()
            yield _listed(name, records)

    return staged(digested.join(repeated, "digest", "left").select("page", "url", "payload", "first").mapInArrow(
        write, "path string, records long"), "archive-manifest")


def _listed(name: str, records: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([records], pa.int64())], ["path", "records"])


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """(WARC fields, block) of each record of an archive, read as a stream with the dictionary it starts with."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != SKIPPABLE:
        raise ValueError("the archive does not start with a dictionary frame")
    unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(stream.read(size)))
    records = unpack.stream_reader(stream, read_size=1 << 18, read_across_frames=True)
    held = b""

    def take(length: int) -> bytes:
        nonlocal held
        parts, have = [held], len(held)
        while have < length:
            if not (more := records.read(max(1 << 16, length - have))):
                raise EOFError("the archive ends within a record")
            parts.append(more)
            have += len(more)
        whole = b"".join(parts)
        held = whole[length:]
        return whole[:length]

    while held or (held := records.read(1 << 16)):
        while (end := held.find(b"\r\n\r\n")) < 0:
            held = take(len(held) + 1) + held
        fields = dict(line.split(": ", 1) for line in take(end + 4).decode("utf-8").split("\r\n")[1:] if line)
        yield fields, take(int(fields["Content-Length"]) + 4)[:-4]


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """Every record of the listed archives.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest`` and
    ``payload`` (null for revisits).  A response whose payload does not match its digest raises an error.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("path").to_pylist():
                rows, size = [], 0
                with store.open_input_stream(f"{base}/{name}") as stream:
                    for fields, block in read_records(stream):
                        http, payload = block.split(b"\r\n\r\n", 1)
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                        kind = fields["WARC-Type"]
                        if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"{name}: damaged payload of {fields['WARC-Record-ID']}")
                        rows.append({
                            "page_id": page_of(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"],
                            "record_type": kind,
                            "refers_to": page_of(fields["WARC-Refers-To"]) if kind == "revisit" else None,
                            "payload_bytes": int(http.rsplit(b"Content-Length: ", 1)[1]), "payload_digest": digest,
                            "payload": payload if kind == "response" else None})
                        size += len(payload)
                        if len(rows) >= 1000 or size >= 16 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = max(1, manifest.count())
    return manifest.select("path").repartition(min(files, 10_000)).mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
              "payload_digest string, payload binary")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and describe each page's record."""
    folder = work_dir(spark, "archives")
    manifest = write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(manifest, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
