"""Exact round trips through archives, and damaged ones."""

import hashlib
import io
import struct

import pytest
import zstandard

from tierlake.llm.shared_files import new_folder
from tierlake.llm.warc_archives import (ArchiveWriter, archived_pages, from_record, read_archive, read_archives,
                                        to_record, with_revisits, write_archives)


class Kept(io.BytesIO):
    def close(self):
        self.content = self.getvalue()


def archive(records, **options):
    out = Kept()
    writer = ArchiveWriter(out, **options)
    for r in records:
        writer.add(r)
    writer.close()
    return out.content


def record(i, payload, **more):
    return to_record(i, f"http://x.y/{i}", payload, len(payload), hashlib.sha1(payload).hexdigest(),
                     "2024-01-01T00:00:00Z", **more)


@pytest.mark.parametrize("chunk", [64, 1000, 4 << 20])
def test_records_of_any_size(chunk):
    payloads = [b"", b"a", b"<p>common words of all pages</p>" * 20] * 60 + [bytes(range(256)) * 3000, b"z" * 400000]
    records = [record(i, p) for i, p in enumerate(payloads)]
    data = archive(records, sample_bytes=20000, dictionary_bytes=2000)
    assert struct.unpack_from("<I", data)[0] == 0x184D2A5D
    assert list(read_archive(io.BytesIO(data), chunk)) == records
    for i, p in enumerate(payloads):
        row = from_record(records[i])
        assert (row["key"], row["payload"], row["problem"]) == (i, p, None)


def test_compressed_dictionary_and_none():
    records = [record(i, b"<p>common words of all pages %d</p>" % i * 9) for i in range(200)]
    data = archive(records, dictionary_bytes=2000)
    size = struct.unpack_from("<I", data, 4)[0]
    small = zstandard.ZstdCompressor().compress(data[8:8 + size])
    packed = data[:4] + struct.pack("<I", len(small)) + small + data[8 + size:]
    assert list(read_archive(io.BytesIO(packed))) == records
    assert list(read_archive(io.BytesIO(archive(records[:1])))) == records[:1]
    assert list(read_archive(io.BytesIO(archive([])))) == []


def test_damaged_archives():
    # The damage is made up for the test.
    records = [record(i, b"payload %d" % i) for i in range(5)]
    data = bytearray(archive(records))
    data[-3] ^= 255  # in the checksum of the last frame
    assert list(read_archive(io.BytesIO(data))) == records[:4] + [None]
    assert list(read_archive(io.BytesIO(data[:-9]))) == records[:4] + [None]
    assert list(read_archive(io.BytesIO(b"no archive"))) == [None]
    good = records[0]
    for bad, problem in [(good.replace(b"WARC/1.1", b"WARC/9"), "no WARC header"), (b"", "no WARC header"),
                         (good.replace(b"WARC-Date", b"WARC-Dote"), "no warc-date"),
                         (good[:-1], "content-length differs"),
                         (good.replace(b"payload 0", b"payload 1"), "payload digest differs"),
                         (good.replace(b"\nContent-Length: 9", b"\nContent-Length: 8"), "payload length differs")]:
        assert from_record(bad)["problem"] == problem
        assert from_record(bad)["payload"] is None


def expected(rows):
    largest = {}
    for key, _, html in rows:
        body = (html or "").encode()
        if len(body) >= 1000:
            largest[body] = max(largest.get(body, key), key)
    out = []
    for key, _, html in rows:
        body = (html or "").encode()
        first = largest.get(body, key)
        out.append((key, len(body), hashlib.sha1(body).hexdigest(), "response" if first == key else "revisit",
                    None if first == key else first, None))
    return sorted(out)


def test_pages_round_trip(spark, tmp_path, odd_dir):
    long = "é" * 500
    rows = [(1, "http://a b\r\n/é", long), (7, None, long), (3, "u", long), (4, "u", long[:-1]), (5, "u", long[:-1]),
            (6, "u", None), (8, "u", ""), (9, "u", "\r\n\r\n\x00"), (-2, "u", "x" * 1000), (-1, "u", "x" * 1000)]
    pages = spark.createDataFrame([(*r, b"x") for r in rows], "page_id long, url string, html string, payload binary")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    assert sorted(map(tuple, archived_pages(spark, str(tmp_path)).collect())) == expected(rows)
    folder = new_folder(spark, "archives")
    files = write_archives(with_revisits(pages), folder)
    texts = {r.key: r.payload for r in read_archives(files, folder).collect()}
    assert texts == {k: None if k in (1, 3, -2) else (h or "").encode() for k, _, h in rows}
    odd = spark.read.parquet(f"{odd_dir}/pages.parquet").select("page_id", "url", "html").collect()
    found = archived_pages(spark, odd_dir).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected([tuple(r) for r in odd if r.page_id is not None]), key=str)


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert archived_pages(spark, str(tmp_path)).count() == 0
