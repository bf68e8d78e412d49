"""WARC archives: writing from many tasks, and reading by byte range.

Each record is a gzip member of its own.  A reading task gets a range of bytes,
looks for the gzip magic, and takes a place for a record's start only if it
decodes to a WARC header.  It owns the records that start inside its range and
reads the last one to its end, past the range if need be.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaydesk.llm.tables import read_corpus_table, stored
from relaydesk.llm.words import slices
from relaydesk.session import work_root

MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
GZIP_WINDOW = 31
RANGE_BYTES = 8 << 20
ARCHIVE_BYTES = 1 << 30
READ_BYTES = 1 << 20
# Tasks to read archives with; beyond it a task reads several ranges.
MOST_READERS = 20_000
LEAST_BYTES_TO_REVISIT = 100
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = "record_id string, record_type string, target_uri string, payload_digest string, refers_to string, payload_bytes long, payload binary"


def record(fields: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member."""
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + f"Content-Length: {len(block)}\r\n\r\n"
    press = zlib.compressobj(6, zlib.DEFLATED, GZIP_WINDOW)
    return press.compress(head.encode() + block + b"\r\n\r\n") + press.flush()


def http_block(payload_bytes: int, payload: bytes) -> bytes:
    return f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n".encode() + payload


def write_archives(responses: DataFrame, folder: str) -> DataFrame:
    """Write ``responses`` to archives in ``folder``; returns (path, bytes) of each archive.

    ``responses`` has record_id, target_uri, payload (text), payload_digest
    (SHA-256, hexadecimal) and refers_to: the id of the record with the same
    payload, null for a full response.  Each attempt of a task writes files of
    its own, and only those of the attempts that count are returned, so a
    repeated task leaves no double records.  ``folder`` is a URI that pyarrow
    can open from every executor.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def fields(row: dict) -> dict[str, str]:
        out = {"WARC-Type": "revisit" if row["refers_to"] else "response", "WARC-Record-ID": f"<{row['record_id']}>", "WARC-Date": date}
        if row["target_uri"]:
            out["WARC-Target-URI"] = " ".join(row["target_uri"].split())
        out["WARC-Payload-Digest"] = f"sha256:{row['payload_digest']}"
        if row["refers_to"]:
            out |= {"WARC-Refers-To": f"<{row['refers_to']}>", "WARC-Profile": SAME_PAYLOAD}
        return out | {"Content-Type": "application/http; msgtype=response"}

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = pafs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        file, path, size = None, "", 0
        for part in slices(batches, "payload"):
            for row in part.to_pylist():
                if file is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    path, size = f"{folder}/{name}", 0
                    file = store.open_output_stream(f"{base}/{name}", compression=None)
                payload = (row["payload"] or "").encode()
                member = record(fields(row), http_block(len(payload), b"" if row["refers_to"] else payload))
                file.write(member)
                size += len(member)
                if size >= ARCHIVE_BYTES:
                    file.close()
                    file = None
                    yield pa.RecordBatch.from_pydict({"path": [path], "bytes": [size]})
        if file is not None:
            file.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "bytes": [size]})

    wanted = responses.select("record_id", "target_uri", "payload", "payload_digest", "refers_to")
    return stored(wanted.mapInArrow(write, "path string, bytes long"))


def members(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """Decoded gzip members that begin in ``start`` to ``end`` and hold a WARC record; a damaged record is an error."""
    data = file.read_at(end - start + len(MAGIC) - 1, start)
    at = 0
    while True:
        at = data.find(MAGIC, at)
        if at < 0 or start + at >= end:
            return
        reader = zlib.decompressobj(GZIP_WINDOW)
        try:
            head = reader.decompress(data[at : at + 4096], len(VERSION))
            if len(head) < len(VERSION) and at + 4096 > len(data):
                head += reader.decompress(reader.unconsumed_tail + file.read_at(4096, start + len(data)), len(VERSION) - len(head))
        except zlib.error:
            head = b""
        if head != VERSION:
            at += 1
            continue
        reader = zlib.decompressobj(GZIP_WINDOW)
        parts, place = [], at
        while not reader.eof:
            piece = data[place : place + READ_BYTES] or file.read_at(READ_BYTES, start + place)
            if not piece:
                raise EOFError(f"the record at byte {start + at} is cut off at byte {start + place}")
            try:
                parts.append(reader.decompress(piece))
            except zlib.error as error:
                raise ValueError(f"the record at byte {start + at} is damaged") from error
            place += len(piece)
        yield b"".join(parts)
        at = place - len(reader.unused_data)
        if at >= len(data):
            return


def parsed(member: bytes) -> dict:
    head, _, rest = member.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    fields = {k.lower(): v for k, v in fields.items()}
    block = rest[: int(fields.get("content-length", 0))]
    payload, length = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = [line.split(b":", 1)[1] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        length = int(stated[0]) if stated and fields.get("warc-type") == "revisit" else len(payload)
    revisit = fields.get("warc-type") == "revisit"
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest()
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"),
        "payload_digest": digest,
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_bytes": length,
        "payload": None if revisit else payload,
    }


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Records of ``archives`` (path, bytes), each range of ``range_bytes`` read by itself.

    Returns record_id, record_type, target_uri, payload_digest (SHA-256),
    refers_to, payload_bytes (of the full payload) and payload, null for revisits.  For a full
    record, size and digest are taken of the payload read, not of its header.
    A record that is cut off or damaged stops the job with an error.
    """
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(range_bytes).cast("long")))
    ranges = archives.select("path", "bytes", starts.alias("start"))
    readers = min(MOST_READERS, 1 + (archives.agg(F.sum("bytes")).first()[0] or 0) // RANGE_BYTES)
    names = [field.split()[0] for field in RECORDS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            for row in part.to_pylist():
                store, path = pafs.FileSystem.from_uri(row["path"])
                with store.open_input_file(path) as file:
                    held, size = [], 0
                    for member in members(file, row["start"], min(row["start"] + range_bytes, row["bytes"])):
                        held.append(parsed(member))
                        size += len(member)
                        if size >= READ_BYTES:
                            yield batch(held)
                            held, size = [], 0
                    if held:
                        yield batch(held)

    def batch(rows: list[dict]) -> pa.RecordBatch:
        kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t) for n, t in zip(names, kinds)], names=names)

    # The rows are tiny, so without a number all ranges would be put into one task.
    return ranges.repartition(readers).mapInArrow(read, RECORDS)


def page_responses(pages: DataFrame, least_bytes: int = LEAST_BYTES_TO_REVISIT) -> DataFrame:
    """Responses to archive for ``pages`` (page_id, url, html); null html counts as empty.

    Of pages with equal html of ``least_bytes`` bytes or more, the one with the smallest
    page_id is stored in full and the others refer to it.
    """
    payload = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload.cast("binary"), 256).alias("payload_digest"))
    sized = hashed.where(F.octet_length("payload") >= least_bytes)
    first = stored(sized.groupBy(F.col("payload_digest").alias("_digest")).agg(F.min("page_id").alias("_first"), F.count("*").alias("_n")).where("_n > 1"))
    joined = hashed.join(first, F.col("payload_digest") == F.col("_digest"), "left")
    refers_to = F.when(F.col("_first") != F.col("page_id"), F.concat(F.lit("urn:page:"), "_first"))
    return joined.select(F.concat(F.lit("urn:page:"), "page_id").alias("record_id"), F.col("url").alias("target_uri"), "payload", "payload_digest", refers_to.alias("refers_to"))


def folder_uri(spark: SparkSession, folder: str) -> str:
    """``folder`` with its file system, which is the cluster's default one if it names none."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    full = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return full.replace("file:/", "file:///", 1) if full.startswith("file:/") and not full.startswith("file://") else full


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive every page, read the archives back, and list what each record holds."""
    folder = folder_uri(spark, f"{work_root(spark)}/warc/{uuid.uuid4().hex}")
    found = read_archives(write_archives(page_responses(read_corpus_table(spark, base, "pages")), folder))
    page = lambda column: F.substring_index(column, ":", -1).cast("long")
    return found.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
