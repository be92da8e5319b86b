"""Pages through an archive and back, with payloads that look like records."""

from __future__ import annotations

import hashlib
import random

import pytest

from quire.llm.web_archive import archive_records, read_archive, write_archive

# A made-up record, complete in itself.
RECORD = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:666>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"


@pytest.fixture(params=[None, 700])
def block_bytes(spark, request):
    """Reads files whole, or in many small blocks."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(name) for name in names]
    if request.param:
        for name in names:
            spark.conf.set(name, str(request.param))
    yield request.param
    for name, value in zip(names, before):
        spark.conf.set(name, value)


def expected(rows):
    first, out = {}, []
    for key, _, html, *_ in rows:
        if key is not None:
            first[html or ""] = min(key, first.get(html or "", key))
    for key, url, html, *_ in rows:
        data = (html or "").encode()
        original = first.get(html or "", key)
        revisit = len(data) >= 100 and key is not None and original < key
        out.append((None if key is None else str(key), url, "revisit" if revisit else "response",
                    str(original) if revisit else None, len(data), hashlib.sha256(data).hexdigest(),
                    None if revisit else data))
    return sorted(out, key=repr)


def test_pages_come_back(spark, scratch_dir, block_bytes):
    pick = random.Random(3)
    bits = [RECORD, "WARC/1.1\r\n", "WARC/1.", "\r\n\r\n", "\r\n", "été ", "x" * 300, "WARWARC/1.0\r\nContent-Length: 40\r\n\r\n", "text "]
    htmls = [None, "", RECORD, RECORD * 30, "a" + RECORD[:-4], "WARC/1.1", "same" * 30, "tiny", "x" * 99, "y" * 100,
             *("".join(pick.choices(bits, k=pick.randint(1, 25))) for _ in range(60))]
    rows = [(k, f"http://a.example/{k}", html, "x") for k, html in enumerate(htmls * 2)]
    rows += [(None, None, "same" * 30, "y"), (7, "u", "other" * 40, "x"), (300, "v", "other" * 40, "x"), (300, "v", "same" * 30, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    write_archive(pages.repartition(3), f"{scratch_dir}/a")
    found = [tuple(r)[:6] + (None if r["payload"] is None else bytes(r["payload"]),) for r in read_archive(spark, f"{scratch_dir}/a").collect()]
    assert sorted(found, key=repr) == expected(rows)


def test_no_pages(spark, scratch_dir):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    write_archive(pages, f"{scratch_dir}/a")
    assert read_archive(spark, f"{scratch_dir}/a").count() == 0


def test_broken_and_binary_files(spark, tmp_path, block_bytes):
    # Made-up files: one is cut off, one has a record of wrong length, one doesn't start with a record.
    def record(body, length=None, version=b"0"):
        return b"WARC/1." + version + b"\r\ncontent-length:  %d\r\nWARC-Type: metadata\r\n\r\n" % (len(body) if length is None else length) + body + b"\r\n\r\n"
    good = [bytes([k]) * (90 * k) + b"\xff\x00WARC/1.0\r\n" for k in range(12)]
    (tmp_path / "cut.warc").write_bytes(b"".join(map(record, good)) + record(b"gone", 400))
    (tmp_path / "wrong.warc").write_bytes(record(b"first") + record(b"second", 3) + record(b"lost") * 20)
    (tmp_path / "junk.warc").write_bytes(b"junk" + record(b"lost"))
    found = archive_records(spark, str(tmp_path)).collect()
    assert sorted(bytes(r["body"]) for r in found) == sorted([*good, b"first", b"sec"])
    assert all("WARC-Type: metadata" in r["headers"] for r in found)


def test_url_stays_on_its_line(spark, scratch_dir):
    pages = spark.createDataFrame([("a b/ü", "http://x/\r\nWARC-Type: no WARC/1.1", "t")], "page_id string, url string, html string")
    write_archive(pages, f"{scratch_dir}/a")
    row = read_archive(spark, f"{scratch_dir}/a").first()
    assert (row["page"], row["url"], row["record_type"]) == ("a b/ü", "http://x/%0D%0AWARC-Type:%20no%20WARC%2F1.1", "response")
