"""Web pages as WARC archives: the same pages always give the same files, byte for byte.

Pages are dealt out by ranges of page_id and sorted, one task a range.  A task
starts a new file whenever the last one has reached its compressed size.  Headers and
digests are made anew from the pages.  A payload is stored once: with the largest
page_id that has it; the others become revisit records that refer to it.

Tasks write under temporary names.  Once all are done, the files that belong to
finished tasks get their names, and a manifest that lists them is written last.
Readers go by the manifest, so a run that dies half-way leaves no archive at all.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.storage import stored

#: Compressed bytes after which a new file starts, and payload bytes of a range.
FILE_BYTES, RANGE_BYTES, LEAST_RANGES = 1 << 30, 1 << 30, 32
_SAMPLE = 32
_PRINTABLE = "".join(map(chr, range(33, 127)))
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FILES = "range int, number int, file string, records bigint, bytes bigint"
_RECORDS = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"


def opened(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that all machines reach, and the folder's path there."""
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder.removeprefix("file:"))


def _record(kind: str, name: str, headers: dict[str, object], block: bytes) -> bytes:
    """One record, compressed by itself, without a clock time in it."""
    lines = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>", **headers}
    lines |= {"WARC-Block-Digest": f"sha1:{_base32(hashlib.sha1(block).digest())}", "Content-Length": len(block)}
    head = "".join(f"{key}: {value}\r\n" for key, value in lines.items() if value is not None)
    return zlib.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", wbits=31)


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


class _Writer:
    """Writes the records of one range to files that roll over by size."""

    def __init__(self, folder: str, part: int, file_bytes: int, date: str):
        self.system, self.folder = opened(folder)
        self.part, self.file_bytes, self.date = part, file_bytes, date
        self.attempt, self.stream, self.files = uuid.uuid4().hex, None, []

    def add(self, record: bytes) -> None:
        if self.stream is None:
            name = f"{self.part:06d}-{len(self.files):04d}"
            self.files.append([self.part, len(self.files), f"{name}-{self.attempt}", 0, 0])
            self.stream = self.system.open_output_stream(f"{self.folder}/{self.files[-1][2]}", compression=None)
            info = b"software: lendlake\r\nformat: WARC File Format 1.1\r\n"
            self._put(_record("warcinfo", f"info {name}", {"WARC-Date": self.date, "WARC-Filename": f"{name}.warc.gz", "Content-Type": "application/warc-fields"}, info))
        self._put(record)
        self.files[-1][3] += 1
        if self.files[-1][4] >= self.file_bytes:
            self.close()

    def _put(self, data: bytes) -> None:
        self.stream.write(data)
        self.files[-1][4] += len(data)

    def close(self) -> None:
        if self.stream is not None:
            self.stream.close()
            self.stream = None


def _page_record(page: dict, refers_to: dict | None, nth: str, date: str) -> bytes:
    digest, payload, target = page["digest"], page["payload"], lambda url: url and quote(url, safe=_PRINTABLE)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {
        "WARC-Date": date,
        "WARC-Target-URI": target(page["url"]),
        "WARC-Payload-Digest": f"sha1:{_base32(digest)}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    name = lambda page_id: f"page {page_id} {digest.hex()}"
    if refers_to is None:
        return _record("response", name(page["page_id"]), headers, http + payload)
    headers |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name(refers_to['page_id']))}>"}
    headers |= {"WARC-Refers-To-Target-URI": target(refers_to["url"]), "Refers-To-Page-ID": refers_to["page_id"]}
    return _record("revisit", f"revisit {nth}", headers, http)


def _ranges(ids: DataFrame, ranges: int) -> np.ndarray:
    """Bounds that cut the ids into so many ranges: from the ids with the smallest hashes, so always the same."""
    rows = ids.where("page_id is not null").orderBy(F.xxhash64("page_id"), "page_id").limit(_SAMPLE * ranges).collect()
    found = np.sort(np.array([row.page_id for row in rows], dtype=np.int64))
    return np.unique(found[np.arange(1, ranges) * len(found) // ranges]) if len(found) else found


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z", file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files below ``folder``; returns the manifest.

    ``folder`` must not hold archives yet, and all machines must reach it.  Payloads
    are the html in UTF-8, empty for null.  Of equal payloads of ``revisit_bytes`` or
    more, the one with the largest page_id is stored.  Repeated rows are revisits of
    the first; a null page_id counts as smallest.  ``date`` is the date of the crawl.
    Files are closed once they hold ``file_bytes``.  An empty table gives no files.
    """
    spark = pages.sparkSession
    system, root = opened(folder)
    if system.get_file_info(f"{root}/manifest").type != fs.FileType.NotFound:
        raise FileExistsError(f"{folder} holds archives already")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    full = pages.select(F.col("page_id").cast("bigint"), "url", payload.alias("payload"))
    full = full.withColumn("digest", F.unhex(F.sha1("payload")))
    thin = stored(full.select("page_id", "url", "digest", F.octet_length("payload").alias("size")), "page-digests")
    copies = thin.where(F.col("size") >= revisit_bytes).groupBy("digest").agg(F.max(F.struct("page_id", "url")).alias("kept"), F.count("*").alias("n"))
    copies = stored(copies.where("n > 1").drop("n"), "repeated-pages")
    ranges = max(LEAST_RANGES, (thin.agg(F.sum("size")).first()[0] or 0) // RANGE_BYTES)
    bounds = _ranges(thin, ranges)

    @F.arrow_udf("int")
    def part_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, ids.fill_null(-(2**63)).to_numpy(zero_copy_only=False), side="right").astype(np.int32))

    # A note on the payload to refer to travels to the writer right before its page.
    notes = thin.join(copies, "digest").where("page_id is null and kept.page_id is not null or page_id < kept.page_id")
    notes = notes.select("page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"), "digest", "kept").distinct()
    rows = full.withColumn("kept", F.lit(None).cast(notes.schema["kept"].dataType)).union(notes).withColumn("part", part_of("page_id"))
    order = ["page_id", "digest", F.col("payload").isNotNull(), "url"]
    temporary = f"{folder}/unfinished-{uuid.uuid4().hex}"
    system.create_dir(opened(temporary)[1])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = note = last = None
        written = 0
        for batch in batches:
            for at in range(batch.num_rows):
                page = {name: batch.column(name)[at].as_py() for name in batch.schema.names}
                key = page["page_id"], page["digest"]
                if page["payload"] is None:
                    note = key, page["kept"]
                    continue
                writer = writer or _Writer(temporary, page["part"], file_bytes, date)
                refers_to = note[1] if note and note[0] == key else None
                if refers_to is None and key == last and len(page["payload"]) >= revisit_bytes:
                    refers_to = first
                elif key != last:
                    first = {"page_id": page["page_id"], "url": page["url"]}
                writer.add(_page_record(page, refers_to, f"{page['part']} {written}", date))
                last, written = key, written + 1
        if writer:
            writer.close()
            columns = zip(*writer.files)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64()))], ["range", "number", "file", "records", "bytes"])

    dealt = rows.repartitionById(len(bounds) + 1, F.col("part")).sortWithinPartitions(*order)
    files = stored(dealt.mapInArrow(write, _FILES), "archive-files")

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = opened(folder)
        for batch in batches:
            names = []
            for old in batch.column("file").to_pylist():
                names.append(f"{old.rsplit('-', 1)[0]}.warc.gz")
                if system.get_file_info(f"{opened(temporary)[1]}/{old}").type != fs.FileType.NotFound:  # else a lost task has named it
                    system.move(f"{opened(temporary)[1]}/{old}", f"{root}/{names[-1]}")
            yield batch.set_column(2, "file", pa.array(names, pa.string()))

    files.mapInArrow(name, _FILES).write.parquet(f"{folder}/manifest")
    system.delete_dir(opened(temporary)[1])
    return spark.read.schema(_FILES).parquet(f"{folder}/manifest")


def _records(stream: gzip.GzipFile) -> Iterator[tuple[dict[str, str], bytes]]:
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"no record starts with {line[:80]!r}")
        headers = {}
        while (line := stream.readline()) != b"\r\n":
            key, _, value = line.decode().partition(": ")
            headers[key] = value.rstrip("\r\n")
        block = stream.read(int(headers["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {headers['WARC-Record-ID']} is cut off")
        yield headers, block


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The page records of the archives that the manifest of ``folder`` lists.

    Returns page_id, url (percent-encoded where it is no plain ASCII), record_type
    (response or revisit), refers_to (the page_id that holds a revisit's payload),
    payload_bytes and payload_digest of the full payload, and payload itself (null for
    revisits and without ``payloads``).  Raises an error where a payload does not have
    its digest or records are missing.
    """
    number = lambda value: None if value is None else int(value)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            names = [field.split()[0] for field in _RECORDS.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], t) for k, t in enumerate(types)], names)

        system, root = opened(folder)
        rows, held = [], 0
        for batch in batches:
            for file, expected in zip(batch.column("file").to_pylist(), batch.column("records").to_pylist()):
                found = 0
                with system.open_input_stream(f"{root}/{file}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for headers, block in _records(stream):
                        kind = headers["WARC-Type"]
                        if kind == "warcinfo":
                            continue
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        if kind == "response" and _base32(hashlib.sha1(payload).digest()) != digest:
                            raise ValueError(f"the payload of {headers['WARC-Record-ID']} does not have its digest")
                        page, refers_to = number(headers.get("Page-ID")), number(headers.get("Refers-To-Page-ID"))
                        size = int(http.rsplit(b"Content-Length: ", 1)[1])
                        rows.append((page, headers.get("WARC-Target-URI"), kind, refers_to, size, digest, payload if payloads and kind == "response" else None))
                        found, held = found + 1, held + (len(payload) if payloads else 0)
                        if len(rows) >= 10_000 or held > 1 << 25:
                            yield packed()
                            rows, held = [], 0
                if found != expected:
                    raise ValueError(f"{file} holds {found} records instead of {expected}")
        yield packed()

    files = spark.read.schema(_FILES).parquet(f"{folder}/manifest")
    ranges = (files.agg(F.max("range")).first()[0] or 0) + 1
    return files.repartitionById(ranges, F.col("range")).mapInArrow(read, _RECORDS)
