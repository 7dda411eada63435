"""Archives written and read back, whole and damaged. All pages are made up for the test."""

from __future__ import annotations

import base64
import gzip
import hashlib
from pathlib import Path

import pytest

from idweave.llm import queries, warc


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload or b"").digest()).decode()


PAGES = [(i, f"http://a.example/ä b?{i}#x", p) for i, p in enumerate([
    b"one", b"", None, b"WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n", b"one", "é\r\n\r\n".encode() * 3000,
    b"\x1f\x8b\x08 no member", b"one", bytes(range(256)) * 5000])] + [(90, None, b"last"), (None, "u", b"last")]


@pytest.fixture
def written(spark, tmp_path):
    rows = spark.createDataFrame(PAGES, "record_id long, uri string, payload binary")
    return warc.write_archives(warc.mark_revisits(rows.coalesce(1)), str(tmp_path / "archive"))


def test_round_trip(written):
    rows = {r["record_id"]: r for r in warc.read_archives(written).collect()}
    assert all(r["problem"] is None for r in rows.values()) and len(rows) == len(PAGES)
    for page, _, payload in PAGES:
        row = rows[None if page is None else str(page)]
        firsts = [p for p, _, other in PAGES if (other or b"") == (payload or b"") and p is not None]
        assert row["payload_digest"] == digest(payload) and row["payload_bytes"] == len(payload or b"")
        if page == firsts[0]:
            assert row["record_type"] == "response" and row["payload"] == (payload or b"")
            assert row["refers_to"] is None
        else:
            assert row["record_type"] == "revisit" and row["refers_to"] == str(firsts[0])


def test_short_payloads_are_kept(spark, tmp_path):
    rows = spark.createDataFrame(PAGES, "record_id long, uri string, payload binary")
    marked = warc.mark_revisits(rows, least_bytes=4)
    assert {r["record_id"] for r in marked.collect() if r["refers_to"] is not None} == {None}


@pytest.mark.parametrize("plain", [False, True])
def test_records_around_damage_are_recovered(spark, written, tmp_path, plain):
    (file,) = written.collect()
    records = sorted(warc.read_archives(written).collect(), key=lambda r: r["offset"])
    data = Path(file["path"]).read_bytes()
    parts = [data[r["offset"]:r["offset"] + r["length"]] for r in records]
    if plain:
        parts = [gzip.decompress(p) for p in parts]
    # Damage made for the test: a changed byte, lost bytes, foreign bytes, and an early end.
    parts[1] = parts[1][:-12] + bytes([parts[1][-12] ^ 1]) + parts[1][-11:]
    parts[4] = parts[4][9:]
    parts[6] = b"WARC/1.1 \x1f\x8b\x08 junk" + parts[6]
    parts[-1] = parts[-1][:-7]
    damaged = tmp_path / "damaged.warc"
    damaged.write_bytes(b"".join(parts))
    got = warc.read_archives(spark.createDataFrame([(str(damaged),), (None,)], "path string")).collect()
    whole = [r["record_id"] for r in sorted(got, key=lambda r: r["offset"]) if r["problem"] is None]
    assert whole == [r["record_id"] for i, r in enumerate(records) if i not in (1, 4, len(records) - 1)]
    assert sum(r["length"] for r in got) == damaged.stat().st_size
    starts = [sum(map(len, parts[:i])) for i in (1, 4, 6, len(parts) - 1)]
    assert sorted(r["offset"] for r in got if r["problem"]) == starts


def test_pages_query(spark, tmp_path):
    pages = [(3, "u", "ä"), (1, "u", "ä"), (2, None, None), (5, "u", ""), (4, "v", "x")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = sorted(map(tuple, queries.archived_pages(spark, str(tmp_path)).collect()))
    e, a, x = digest(b""), digest("ä".encode()), digest(b"x")
    assert got == [(1, 2, a, "response", None), (2, 0, e, "response", None), (3, 2, a, "revisit", 1),
                   (4, 1, x, "response", None), (5, 0, e, "revisit", 2)]


def test_no_pages(spark, tmp_path):
    rows = spark.createDataFrame([], "record_id long, uri string, payload binary")
    assert warc.read_archives(warc.write_archives(warc.mark_revisits(rows), str(tmp_path / "none"))).count() == 0
