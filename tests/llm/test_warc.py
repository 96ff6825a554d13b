"""WARC archive: round trip of records and payloads, digests against hashlib."""

from __future__ import annotations

import base64
import hashlib

import pytest

from grantflow.llm.warc import read_records, reconstruct_records, write_archive

PAGES = [(1, "http://a.example/", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "http://c.example/\r\nx", "<p>é</p>"),
         (4, "http://d.example/", None), (5, "http://e.example/", ""), (9, "", "<p>same</p>"), (10, "u", "long " * 20_000)]


@pytest.mark.parametrize("least", [0, 5])
def test_records_round_trip(spark, tmp_path, least):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, payload string")
    write_archive(pages, str(tmp_path / "a"), least)
    got = {r["page_id"]: r for r in read_records(spark, str(tmp_path / "a")).collect()}
    full = {r["page_id"]: r for r in reconstruct_records(spark, str(tmp_path / "a")).collect()}
    assert len(got) == len(full) == len(PAGES)
    for page_id, url, html in PAGES:
        data = (html or "").encode()
        last = max(p for p, _, h in PAGES if (h or "").encode() == data)
        refers = last if last != page_id and len(data) >= least else None
        r = got[page_id]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r["record_type"], r["refers_to"]) == ("revisit" if refers else "response", refers)
        assert bytes(full[page_id]["payload"]) == data
        header, body = bytes(full[page_id]["record"]).split(b"\r\n\r\n", 1)
        assert body == (b"" if refers else data) + b"\r\n\r\n"
        assert f"Content-Length: {0 if refers else len(data)}" in header.decode().split("\r\n")
    assert spark.read.parquet(str(tmp_path / "a" / "payloads")).count() == len({h or "" for _, _, h in PAGES})


def test_repeated_rows_missing_ids_and_no_rows(spark, tmp_path):
    rows = [(1, "u", "x"), (1, "u", "x"), (None, "u", "x"), (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_archive(pages, str(tmp_path / "b"))
    assert [r["record_type"] for r in read_records(spark, str(tmp_path / "b")).collect()] == ["response"] * 4
    write_archive(pages.limit(0), str(tmp_path / "c"))
    assert read_records(spark, str(tmp_path / "c")).count() == 0


def test_damaged_payload_is_noticed(spark, tmp_path):
    write_archive(spark.createDataFrame([(1, "u", "x")], "page_id long, url string, html string"), str(tmp_path / "d"))
    payloads = spark.read.parquet(str(tmp_path / "d" / "payloads")).collect()
    spark.createDataFrame([(payloads[0][0], bytearray(b"y"))], "payload_digest string, payload binary").write.mode(
        "overwrite").parquet(str(tmp_path / "d" / "payloads"))
    with pytest.raises(Exception, match="damaged payload"):
        read_records(spark, str(tmp_path / "d")).collect()
