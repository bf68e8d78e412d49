"""Archives written and read back, whatever the byte ranges are."""

import gzip
import hashlib
import random

import pyarrow as pa
import pytest

from relaydesk.llm.warc import MAGIC, members, page_responses, parsed, read_archives, record, write_archives


def pages():
    rng = random.Random(3)
    noise = "".join(chr(rng.randint(32, 0x2FFF)) for _ in range(200_000))
    same = "<p>" + "the same page " * 20
    htmls = [None, "", "<p>short", "<p>short", same, same, same, noise, "\x1f\x8b\x08 not a record\r\n\r\nWARC/1.1\r\n" * 5, "é" * 50, "é" * 50, "x" * 99, "x" * 99]
    return [(20 - i, f"http://site.example/{i}" if i % 3 else None, h) for i, h in enumerate(htmls)]


@pytest.mark.parametrize("range_bytes", [97, 5_000, 8 << 20])
def test_every_page_comes_back_once(spark, scratch_dir, range_bytes):
    rows = pages()
    frame = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, payload string")
    archives = write_archives(page_responses(frame), f"file://{scratch_dir}/archives")
    got = {r["record_id"]: r for r in read_archives(archives, range_bytes).collect()}
    assert read_archives(archives, range_bytes).count() == len(rows) == len(got)
    for page_id, url, html in rows:
        payload = (html or "").encode()
        first = min(i for i, _, h in rows if (h or "").encode() == payload) if len(payload) >= 100 else page_id
        r = got[f"urn:page:{page_id}"]
        assert (r["target_uri"], r["payload_bytes"], r["payload_digest"]) == (url, len(payload), hashlib.sha256(payload).hexdigest())
        if first == page_id:
            assert (r["record_type"], r["refers_to"], bytes(r["payload"])) == ("response", None, payload)
        else:
            assert (r["record_type"], r["refers_to"], r["payload"]) == ("revisit", f"urn:page:{first}", None)


def archive_of(blocks):
    """An archive made up for the test, and where its records start."""
    data, starts = b"", []
    for number, block in enumerate(blocks):
        starts.append(len(data))
        data += record({"WARC-Type": "response", "WARC-Record-ID": f"<{number}>"}, block)
    return data, starts


def test_a_record_belongs_to_the_range_it_starts_in_wherever_ranges_end():
    rng = random.Random(5)
    data, starts = archive_of([b"", b"short", b"x" * 5000, *(rng.randbytes(60) for _ in range(9))])
    file = pa.BufferReader(data)
    for end in range(1, len(data)):
        halves = [[parsed(m)["record_id"] for m in members(file, a, b)] for a, b in ((0, end), (end, len(data)))]
        assert halves == [[str(n) for n, at in enumerate(starts) if at < end], [str(n) for n, at in enumerate(starts) if at >= end]]


def test_gzip_magic_in_a_stored_payload_starts_no_record():
    rng = random.Random(6)  # noise cannot be compressed, so it is stored as it is
    payloads = [rng.randbytes(500) + gzip.compress(b"not a record %d" % n) + rng.randbytes(500) for n in range(30)]
    data, starts = archive_of(payloads)
    assert data.count(MAGIC) == 60
    file = pa.BufferReader(data)
    found = [parsed(m) for at in range(0, len(data), 211) for m in members(file, at, min(at + 211, len(data)))]
    assert [r["payload"] for r in found] == payloads


def test_damaged_and_cut_off_records_are_errors():
    data, starts = archive_of([b"a first record", random.Random(7).randbytes(4000)])
    damaged = bytearray(data)
    damaged[-8] ^= 1  # the checksum
    with pytest.raises(ValueError):
        list(members(pa.BufferReader(bytes(damaged)), 0, len(data)))
    with pytest.raises(EOFError):
        list(members(pa.BufferReader(data[:-100]), 0, len(data) - 100))


def test_no_pages_make_no_records(spark, scratch_dir):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(page_responses(empty), f"file://{scratch_dir}/a")).collect() == []
