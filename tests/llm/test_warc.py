import gzip
import hashlib
import io

import pytest

from paylens.llm.warc import read_archives, read_records, record, write_archives
from paylens.session import work_dir

DATE = "2024-01-01T00:00:00Z"


def test_round_trip(spark, rng):
    long = "<p>é\r\n\r\n" * 300
    pages = [(1, "https://a.example/é?x=1 2", long), (9, "u\r\nInjected: yes", long), (4, None, long), (2, "u", "short"), (3, "u", "short")]
    pages += [(5, "u", None), (6, "u", ""), (None, "u", long), (9, "u", long), (7, "u", "x" * 3_000_000)]
    pages += [(100 + i, "u", "".join(rng.choices("ab\n<>", k=rng.randrange(3000)))) for i in range(50)]
    df = spark.createDataFrame([(*p, "kept out") for p in pages], "page_id long, url string, html string, digest string").repartition(3)
    archives = write_archives(df, work_dir(spark, "warc"), DATE, archive_bytes=4000)
    assert archives.count() > 3
    got = read_archives(spark, archives, with_payload=True).collect()
    key = lambda r: (str(r[0]), r[1], r[2], r[3], str(r[4]))
    expected = []
    for page_id, _, html in pages:
        data = (html or "").encode()
        revisit = html == long and page_id != 9
        expected.append((page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", 9 if revisit else None))
    assert sorted(map(key, got)) == sorted(map(key, expected))
    payloads = {r.page_id: r.payload.decode() for r in got if r.record_type == "response"}
    assert all(payloads[i] == (html or "") for i, _, html in pages if i in payloads)


def test_damage_is_noticed():
    whole = record(1, "u", b"payload " * 500, None, DATE) + record(2, "u", b"", None, DATE)
    assert len(list(read_records(io.BytesIO(whole)))) == 2
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(whole[:-20])))


def foreign_record(kind, number, block, *fields):
    """A record as another crawler might write it, made up here."""
    named = f"<urn:uuid:00000000-0000-4000-8000-{number:012}>"
    head = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: {named}", f"WARC-Date: {DATE}", f"content-length:{len(block)}", *fields]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def test_archives_of_other_origin(spark, tmp_path):
    http, page = "Content-Type: application/http;msgtype=", b"<html>hello</html>"
    message = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + page
    right = f"WARC-Payload-Digest: sha1:{hashlib.sha1(page).hexdigest()}"
    records = [
        foreign_record("warcinfo", 1, b"software: other\r\n", "Content-Type: application/warc-fields"),
        foreign_record("request", 2, b"GET / HTTP/1.1\r\nHost: h\r\n\r\n", http + "request", "WARC-Target-URI: https://h/"),
        foreign_record("response", 3, message, http + "response", "WARC-Target-URI:\r\n https://h/", right),
        foreign_record("response", 4, message, http + "response", f"WARC-Block-Digest: sha256:{hashlib.sha256(message).hexdigest()}", "WARC-Payload-Digest: odd:1"),
        foreign_record("revisit", 5, b"", http + "response", right, "WARC-Refers-To: <urn:uuid:3>"),
        foreign_record("metadata", 6, b""),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(records))
    archives = spark.createDataFrame([(str(tmp_path / "a.warc.gz"),)], "path string")
    got = read_archives(spark, archives, with_payload=True).orderBy("record_id").collect()
    assert [r.record_type for r in got] == ["warcinfo", "request", "response", "response", "revisit", "metadata"]
    assert [r.payload for r in got] == [b"software: other\r\n", b"", page, page, None, b""]
    assert got[2].url == "https://h/" and got[4].refers_to_record == "<urn:uuid:3>" and got[4].payload_bytes is None
    assert {r.payload_digest for r in got[2:5]} == {hashlib.sha1(page).hexdigest()} and {r.page_id for r in got} == {None}
    wrong = foreign_record("response", 7, message + b"!", http + "response", right)
    with pytest.raises(ValueError, match="payload digest"):
        list(read_records(io.BytesIO(wrong)))


def test_no_pages(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(spark, write_archives(none, work_dir(spark, "warc"), DATE)).collect() == []
