from __future__ import annotations

import base64
import gzip
import hashlib

from ledgerline.llm import warc

DATE = "2025-01-01T00:00:00Z"


def sha(payload: str | None) -> str:
    return base64.b32encode(hashlib.sha1((payload or "").encode()).digest()).decode()


def test_round_trip(spark, tmp_path):
    """Invented pages: null, empty, repeated and long payloads, and payloads that look like archives."""
    html = [None, "", "<p>a</p>", "é\x00\r\n\r\nWARC/1.1\r\n", "<p>a</p>", "x" * 3_000_000, "<p>a</p>", "\x1f\x8b\x08", "y" * (1 << 24)]
    rows = [(k, None if k % 2 else f"http://h/{k}", h, "id") for k, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    path = str(tmp_path / "archives")
    warc.write_archives(warc.with_record_types(pages), path)
    got = {r["record_id"]: r for r in warc.read_archives(spark, path).collect()}
    assert len(got) == len(rows) and {r["status"] for r in got.values()} == {"record"}
    for k, text in enumerate(html):
        r, first = got[f"<urn:page:{k}>"], min(j for j, other in enumerate(html) if (other or "") == (text or ""))
        assert (r["payload_digest"], r["payload_bytes"]) == (sha(text), len((text or "").encode()))
        assert r["record_type"] == ("response" if first == k else "revisit")
        assert r["refers_to"] == (None if first == k else f"<urn:page:{first}>")
        assert r["payload"] == ((text or "").encode() if first == k else b"")
    assert all(gzip.decompress(p.read_bytes()) for p in (tmp_path / "archives").glob("part-*") if p.stat().st_size)


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(warc.with_record_types(pages), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_salvage_recovers_what_follows_damage():
    """Archives that the test corrupts on purpose: a flipped byte, a cut member, junk between records."""
    plain = [warc.record(k, None, b"payload %d " % k * 50, base64.b32encode(hashlib.sha1(b"payload %d " % k * 50).digest()).decode(), None, DATE) for k in range(6)]
    for parts in (plain, [gzip.compress(p) for p in plain]):
        flipped = bytearray(parts[1])
        flipped[len(flipped) // 2] ^= 0xFF
        data = parts[0] + bytes(flipped) + parts[2] + b"junk\r\n" + parts[3] + parts[4][: len(parts[4]) // 2] + parts[5]
        found = list(warc.salvage(data))
        assert [e["record_id"] for e in found if e["status"] == "record"] == [f"<urn:page:{k}>" for k in (0, 2, 3, 5)]
        assert [e["length"] for e in found if e["status"] == "gap"] == [len(parts[1]), 6, len(parts[4]) // 2]
        assert sum(e["length"] for e in found) == len(data)
    assert list(warc.salvage(b"")) == []
    assert [e["status"] for e in warc.salvage(b"no archive")] == ["gap"]


def test_a_header_may_have_any_length(spark, tmp_path):
    """Invented page with a URL of 200,000 characters."""
    url = "http://h/" + "u" * 200_000
    pages = spark.createDataFrame([(1, url, "<p>a</p>"), (2, "http://h/2", "<p>b</p>")], "page_id long, url string, html string")
    warc.write_archives(warc.with_record_types(pages), str(tmp_path / "long"))
    got = {r["record_id"]: r["uri"] for r in warc.read_archives(spark, str(tmp_path / "long")).collect()}
    assert got == {"<urn:page:1>": url, "<urn:page:2>": "http://h/2"}


def test_damage_inside_a_member_costs_only_its_record():
    """One gzip member of six records, of which the test corrupts the second and cuts the last on purpose."""
    parts = [warc.record(k, None, b"payload %d" % k, sha(f"payload {k}"), None, DATE) for k in range(6)]
    bad = parts[1].replace(b"payload 1", b"paXload 1")
    data = gzip.compress(parts[0] + bad + b"".join(parts[2:5]) + parts[5][:-9])
    found = list(warc.salvage(data))
    assert [e["record_id"] for e in found if e["status"] == "record"] == [f"<urn:page:{k}>" for k in (0, 2, 3, 4)]
    gaps = [(e["inner_offset"], e["inner_length"]) for e in found if e["status"] == "gap"]
    assert gaps == [(len(parts[0]), len(bad)), (sum(map(len, parts[:5])), len(parts[5]) - 9)]
    assert {(e["offset"], e["length"]) for e in found} == {(0, len(data))}
