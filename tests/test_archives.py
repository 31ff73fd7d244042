"""Archive listing, member choice, landing and fetch, on ZIPs built by the test."""

import datetime as dt
import io
import os
import zipfile

import pytest

from paylens.schema import ARCHIVE_SCHEMA
from paylens.sources import archives

HEADER = b"work_year,experience_level,employment_type,job_title,salary,salary_currency,salary_in_usd," \
    b"employee_residence,remote_ratio,company_location,company_size\n"


def zip_of(*members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


CSV_A = HEADER + b"2024,SE,FT,Data Engineer,100,USD,100,US,0,US,M\n"
CSV_B = HEADER + b"2023,MI,FT,Analyst,90,USD,90,US,50,US,S\n"


@pytest.fixture(scope="module")
def archive_rows(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        (1, "https://x/1.zip", t, 200, zip_of(("notes.txt", b"hi"), ("b.csv", CSV_B), ("a.csv", CSV_A))),
        (2, "https://x/2.zip", t, 200, zip_of(("dir/x.csv", CSV_A))),
        (3, "https://x/3.zip", t, 200, zip_of(("X.CSV", CSV_A))),
        (4, "https://x/4.zip", t, 200, zip_of()),
        (5, "https://x/5.zip", t, 200, zip_of(("../x.csv", CSV_B))),
        (6, "https://x/6.zip", t, 200, b"<html>not a zip</html>"),
        (7, "https://x/7.zip", t, 404, None),
        (8, "file:///inbox/8.zip", t, None, zip_of(("y.csv", CSV_A))),
        (9, "https://x/9.zip", t, 200, zip_of(("a.csv", CSV_A))[:-30]),
        (10, "https://x/10.zip", t, 500, zip_of(("a.csv", CSV_A))),
    ]
    return spark.createDataFrame(rows, ARCHIVE_SCHEMA)


def test_member_listing(archive_rows):
    got = [tuple(r) for r in archives.list_members(archive_rows).orderBy("archive_id", "position").collect()]
    assert (1, 1, "notes.txt", 2, False) in got
    assert (1, 2, "b.csv", len(CSV_B), True) in got
    assert (1, 3, "a.csv", len(CSV_A), False) in got
    assert (2, 1, "dir/x.csv", len(CSV_A), True) in got
    assert (3, 1, "X.CSV", len(CSV_A), False) in got
    assert (5, 1, "../x.csv", len(CSV_B), True) in got
    assert (8, 1, "y.csv", len(CSV_A), True) in got
    ids = {r[0] for r in got}
    assert not ids & {4, 6, 7, 10}


def test_extract_and_land(spark, archive_rows, tmp_path):
    landing = str(tmp_path / "landing")
    out = {r.archive_id: r for r in archives.extract_and_land(archive_rows, landing).collect()}
    assert out[1].ok and out[1].member == "b.csv" and out[1].n_bytes == len(CSV_B)
    with open(out[1].landed_path, "rb") as f:
        assert f.read() == CSV_B
    assert out[2].ok and out[2].member == "dir/x.csv"
    assert out[8].ok
    assert out[5].ok and os.path.dirname(out[5].landed_path) == landing
    for bad in (3, 4, 6, 7, 9, 10):
        assert not out[bad].ok and out[bad].error and out[bad].landed_path is None and out[bad].n_bytes is None
    for none_member in (3, 4, 6, 7, 10):
        assert out[none_member].member is None
    paths = [r.landed_path for r in out.values() if r.ok]
    assert len(paths) == len(set(paths))
    assert sorted(os.listdir(landing)) == sorted([os.path.basename(p) for p in paths] + ["_manifest"])
    assert not (tmp_path / "x.csv").exists()


def test_overwrite_flag(spark, archive_rows, tmp_path):
    landing = str(tmp_path / "landing")
    one = archive_rows.where("archive_id = 1")
    first = archives.extract_and_land(one, landing).collect()[0]
    with open(first.landed_path, "wb") as f:
        f.write(b"different")
    kept = archives.extract_and_land(one, landing, overwrite=False).collect()[0]
    assert not kept.ok and kept.error
    with open(first.landed_path, "rb") as f:
        assert f.read() == b"different"
    replaced = archives.extract_and_land(one, landing, overwrite=True).collect()[0]
    assert replaced.ok
    with open(first.landed_path, "rb") as f:
        assert f.read() == CSV_B
    same = archives.extract_and_land(one, landing, overwrite=False).collect()[0]
    assert same.ok


def test_fetch_file_urls_and_injected_errors(spark, tmp_path):
    good = tmp_path / "a.zip"
    good.write_bytes(zip_of(("a.csv", CSV_A)))
    urls = spark.createDataFrame([(f"file://{good}",), (f"file://{tmp_path}/missing.zip",)], "source_url string")
    got = {r.source_url: r for r in archives.fetch(urls, str(tmp_path / "fetched")).collect()}
    assert open(got[f"file://{good}"].body_path, "rb").read() == good.read_bytes()
    assert got[f"file://{good}"].http_status is None
    missing = got[f"file://{tmp_path}/missing.zip"]
    assert missing.body_path is None and missing.error


class _Response(io.BytesIO):
    def __init__(self, status, body):
        super().__init__(body)
        self.status = status


def _opener(url):
    return _Response(404, b"gone") if "missing" in url else _Response(200, b"zip bytes")


def test_fetch_http_status_through_opener(spark, tmp_path):
    urls = spark.createDataFrame([("https://h/ok.zip",), ("https://h/missing.zip",)], "source_url string")
    got = {r.source_url: r for r in archives.fetch(urls, str(tmp_path), opener=_opener).collect()}
    assert open(got["https://h/ok.zip"].body_path, "rb").read() == b"zip bytes" and got["https://h/ok.zip"].http_status == 200
    assert got["https://h/missing.zip"].body_path is None and got["https://h/missing.zip"].http_status == 404


def test_archives_from_files_feed_the_same_extraction(spark, tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    (folder / "a.zip").write_bytes(zip_of(("a.csv", CSV_A)))
    (folder / "b.zip").write_bytes(b"not a zip")
    rows = archives.archives_from_files(spark, str(folder))
    assert rows.count() == 2 and rows.where("http_status is not null").count() == 0
    out = sorted((r.ok, r.member) for r in archives.extract_and_land(rows, str(tmp_path / "landing")).collect())
    assert out == [(False, None), (True, "a.csv")]


def test_read_csv_with_schema(spark, tmp_path):
    from paylens.schema import SURVEY_SCHEMA
    from paylens.sources.tables import read_csv

    path = tmp_path / "s.csv"
    path.write_bytes(HEADER + b'2024,SE,FT,"x ""y"", z",100,USD,,US,0,US,M\n')
    (row,) = read_csv(spark, str(path), SURVEY_SCHEMA).collect()
    assert row.job_title == 'x "y", z' and row.salary_in_usd is None and row.work_year == 2024


def test_parsing_archives_equals_parsing_what_was_landed(spark, archive_rows, tmp_path):
    from paylens.sources import survey_csv

    landed = archives.extract_and_land(archive_rows, str(tmp_path / "landing"))
    a = sorted(map(tuple, survey_csv.parse_landed(landed).collect()), key=str)
    b = sorted(map(tuple, survey_csv.parse_archives(archive_rows).collect()), key=str)
    assert a == b and len(a) > 0


def test_damaged_and_encrypted_members_are_error_rows(spark, tmp_path):
    from paylens.sources import survey_csv

    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("a.csv", CSV_A * 50)
    # Made up for the test: one archive with overwritten data, one marked as encrypted.
    damaged, encrypted = bytearray(buf.getvalue()), bytearray(buf.getvalue())
    damaged[60:80] = b"\xff" * 20
    encrypted[6] |= 1
    encrypted[encrypted.index(b"PK\x01\x02") + 8] |= 1
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([(1, "u", t, 200, bytes(damaged)), (2, "u", t, 200, bytes(encrypted)), (3, "u", t, 200, buf.getvalue())], ARCHIVE_SCHEMA)
    out = {r.archive_id: r for r in archives.extract_and_land(rows, str(tmp_path / "landing")).collect()}
    assert [out[i].ok for i in (1, 2, 3)] == [False, False, True] and out[1].error and out[2].error
    assert sorted(os.listdir(tmp_path / "landing")) == ["_manifest", "archive-3.csv"]
    assert {r.archive_id for r in survey_csv.parse_archives(rows).collect()} == {3}


class _Interrupted(_Response):
    def read(self, size=-1):
        import http.client

        raise http.client.IncompleteRead(b"half")


class _ClosedEarly(_Response):
    length = 7  # bytes announced that never came


def test_interrupted_body_is_an_error_row(spark, tmp_path):
    urls = spark.createDataFrame([(i, f"https://h/{n}.zip") for i, n in enumerate(("a", "cut", "short"))], "archive_id long, source_url string")
    kinds = {"cut": _Interrupted, "short": _ClosedEarly}
    opener = lambda url: next((kind for name, kind in kinds.items() if name in url), _Response)(200, b"")
    fetched = archives.fetch(urls, str(tmp_path), opener=opener)
    got = {r.archive_id: tuple(r)[2:5] for r in archives.fetch_outcomes(fetched).collect()}
    assert got == {0: (200, True, 0), 1: (200, False, None), 2: (200, False, None)}
    assert len(list(tmp_path.glob("body-*"))) == 1


def test_fetched_bodies_are_kept_for_extraction(spark, tmp_path):
    sources = tmp_path / "sources"
    sources.mkdir()
    bodies = {1: zip_of(("a.csv", CSV_A)), 2: b"<html>not a ZIP</html>", 3: b"", 4: zip_of(("b.csv", CSV_B))}
    for number, body in bodies.items():
        (sources / f"{number}.zip").write_bytes(body)
    urls = spark.createDataFrame([(i, f"file://{sources}/{i}.zip") for i in [*bodies, 5]], "archive_id long, source_url string")
    fetched = archives.fetch(urls, str(tmp_path / "fetched"))
    for number in bodies:
        (sources / f"{number}.zip").unlink()  # a second use of the result fetches nothing
    kept = {r.archive_id: open(r.body_path, "rb").read() for r in fetched.where("error is null").collect()}
    assert kept == bodies
    assert [(r.archive_id, r.member) for r in archives.list_members(fetched).orderBy("archive_id").collect()] == [(1, "a.csv"), (4, "b.csv")]
    landed = {r.archive_id: r for r in archives.extract_and_land(fetched, str(tmp_path / "landing")).collect()}
    assert [i for i in sorted(landed) if landed[i].ok] == [1, 4]
    assert open(landed[1].landed_path, "rb").read() == CSV_A


def test_second_run_loads_only_what_it_landed(spark, tmp_path):
    from paylens.plans.end_to_end import urls_to_report

    for name, text in (("a", CSV_A), ("b", CSV_B)):
        (tmp_path / f"{name}.zip").write_bytes(zip_of(("x.csv", text)))
        urls_to_report(spark, [f"file://{tmp_path}/{name}.zip"], str(tmp_path / "work"), "loaded_twice")
    assert [r.job_title for r in spark.table("loaded_twice").collect()] == ["Analyst"]
