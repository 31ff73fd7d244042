"""Table loads, reloads, interrupted loads, the report and the end-to-end job."""

import datetime as dt
import io
import os
import uuid
import zipfile

import pytest
from pyspark.sql import functions as F

from paylens import jobs
from paylens.plans import end_to_end, report, salaries
from paylens.schema import ARCHIVE_SCHEMA, SURVEY_COLUMNS
from paylens.sources import archives, ingest, tables

HEADER = ",".join(SURVEY_COLUMNS)


def csv_bytes(n, title="Data Engineer", salary=100000, bad_rows=0):
    lines = [HEADER] + [f"2024,SE,FT,{title},{salary + i},USD,{salary + i},US,0,US,M" for i in range(n)]
    lines += [f"2024,SE,FT,{title},1,USD,n/a,US,0,US,M" for _ in range(bad_rows)]
    return ("\n".join(lines) + "\n").encode()


def zipped(data, name="s.csv"):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr(name, data)
    return buf.getvalue()


def archive_frame(spark, contents):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [(i + 1, f"https://x/{i}.zip", t, 200, c) for i, c in enumerate(contents)], ARCHIVE_SCHEMA
    )


def test_replace_table_creates_then_replaces(spark, tmp_path):
    name = f"t_{uuid.uuid4().hex[:8]}"
    root = str(tmp_path / name)
    first = tables.replace_table(tables.with_row_id(spark.range(12).withColumnRenamed("id", "v")), name, root)
    assert first.created and first.rows_loaded == 12
    schema = spark.table(name).schema
    second = tables.replace_table(tables.with_row_id(spark.range(5).withColumnRenamed("id", "v")), name, root)
    assert not second.created and second.rows_loaded == 5
    t = spark.table(name)
    assert t.count() == 5 and t.schema == schema
    assert t.select(F.count_distinct("id")).first()[0] == 5
    assert t.where("id is null").count() == 0


def test_reload_with_other_columns_or_format(spark, tmp_path):
    name = f"t_{uuid.uuid4().hex[:8]}"
    root = str(tmp_path / name)
    tables.replace_table(spark.createDataFrame([(1, "a")], "x int, y string"), name, root)
    failing = spark.range(9).select(F.when(F.col("id") == 5, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("z"))
    with pytest.raises(Exception):
        tables.replace_table(failing, name, root)
    assert [r.asDict() for r in spark.table(name).collect()] == [{"x": 1, "y": "a"}]
    again = tables.replace_table(spark.createDataFrame([("1", 2.5, None)], "x string, z double, w date"), name, root)
    assert not again.created and [r.asDict() for r in spark.table(name).collect()] == [{"x": "1", "z": 2.5, "w": None}]
    tables.replace_table(spark.createDataFrame([("2", 0.5)], "x string, z double"), name, root, fmt="json")
    assert [r.asDict() for r in spark.table(name).collect()] == [{"x": "2", "z": 0.5}]
    tables.replace_table(spark.createDataFrame([("3", 1.5)], "x string, z double"), name, root, fmt="orc")
    assert [r.asDict() for r in spark.table(name).collect()] == [{"x": "3", "z": 1.5}]


def test_interrupted_load_leaves_previous_content(spark, tmp_path):
    name = f"t_{uuid.uuid4().hex[:8]}"
    root = str(tmp_path / name)
    tables.replace_table(spark.range(3), name, root)
    failing = spark.range(100).select(F.when(F.col("id") == 50, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        tables.replace_table(failing, name, root)
    assert sorted(r.id for r in spark.table(name).collect()) == [0, 1, 2]
    again = tables.replace_table(spark.range(7), name, root)
    assert not again.created and spark.table(name).count() == 7


def test_load_survey_table_and_quarantine(spark, tmp_path):
    src = archive_frame(spark, [zipped(csv_bytes(4, bad_rows=1)), zipped(csv_bytes(3, "Analyst"))])
    landing = str(tmp_path / "landing")
    landed = archives.extract_and_land(src, landing)
    name = f"s_{uuid.uuid4().hex[:8]}"
    load = ingest.load_survey_table(landed, name, str(tmp_path / name))
    assert load.created and load.rows_loaded == 7 and load.rows_quarantined == 1
    t = spark.table(name)
    assert t.columns == list(SURVEY_COLUMNS) + ["id"]
    assert t.count() == 7 and t.select(F.count_distinct("id")).first()[0] == 7
    q = spark.read.parquet(load.quarantine_location).collect()
    assert len(q) == 1 and q[0].line_no == 6 and "n/a" in q[0].raw_line


def test_read_table_projects_and_checks_columns(spark, tmp_path):
    name = f"r_{uuid.uuid4().hex[:8]}"
    tables.replace_table(spark.createDataFrame([(2024, "SE", "A", 1, 0, "M", "x")], "work_year int, experience_level string, job_title string, salary_in_usd bigint, remote_ratio int, company_size string, extra string"), name, str(tmp_path / name))
    assert tables.read_table(spark, name).columns == [
        "work_year", "experience_level", "job_title", "salary_in_usd", "remote_ratio", "company_size"
    ]
    bad = f"b_{uuid.uuid4().hex[:8]}"
    tables.replace_table(spark.createDataFrame([(2024, "SE")], "work_year int, experience_level string"), bad, str(tmp_path / bad))
    with pytest.raises(ValueError):
        tables.read_table(spark, bad)


def test_report_is_written_in_order(spark, tmp_path, sf0001):
    df = salaries.project_analysis_columns(spark.read.parquet(f"{sf0001}/pay_reports.parquet"))
    path = str(tmp_path / "report.md")
    with open(path, "w") as f:
        f.write("old report")
    report.publish_report(df, path)
    text = open(path).read()
    assert text.startswith(report.TITLE)
    captions = [c for c, _, _ in report.REPORT_ANALYSES]
    positions = [text.index(f"### {c}") for c in captions]
    assert positions == sorted(positions)
    top = salaries.top_job_titles(df).collect()
    section = text.split("### Top 20 job titles")[1].split("###")[0]
    table_rows = [ln for ln in section.splitlines() if ln.startswith("| ") and "---" not in ln][1:]
    assert len(table_rows) == len(top)
    assert table_rows[0].startswith(f"| {top[0].job_title if top[0].job_title is not None else 'NULL'} |")
    assert not [p for p in os.listdir(tmp_path) if ".parts-" in p]


def test_end_to_end_and_failure_before_load(spark, tmp_path):
    src = archive_frame(spark, [zipped(csv_bytes(6, salary=110000)), b"junk"])
    name = f"e_{uuid.uuid4().hex[:8]}"
    out = end_to_end.archives_to_report(
        src, str(tmp_path / "landing"), name, str(tmp_path / name), str(tmp_path / "r.md")
    )
    assert [tuple(r)[:3] for r in out.distribution.collect()] == [("SE", "Senior Level", 6)]
    assert os.path.exists(tmp_path / "r.md")
    before = spark.table(name).count()
    only_bad = archive_frame(spark, [zipped(csv_bytes(0, bad_rows=2))])
    with pytest.raises(RuntimeError):
        end_to_end.archives_to_report(
            only_bad, str(tmp_path / "landing2"), name, str(tmp_path / name), str(tmp_path / "r2.md")
        )
    assert spark.table(name).count() == before
    assert not os.path.exists(tmp_path / "r2.md")


def test_salary_table_read_follows_the_folder(spark, sf0001, sf001):
    from paylens import jobs

    small = jobs.salary_table_read(spark, sf0001).count()
    large = jobs.salary_table_read(spark, sf001).count()
    assert small == spark.read.parquet(f"{sf0001}/pay_reports.parquet").count()
    assert large == spark.read.parquet(f"{sf001}/pay_reports.parquet").count()


def test_urls_to_report(spark, tmp_path):
    from paylens.plans.end_to_end import urls_to_report

    good = tmp_path / "a.zip"
    good.write_bytes(zipped(csv_bytes(4, salary=120000)))
    name = f"u_{uuid.uuid4().hex[:8]}"
    out = urls_to_report(spark, [f"file://{good}", f"file://{tmp_path}/missing.zip"], str(tmp_path / "work"), name)
    assert [tuple(r)[:3] for r in out.distribution.collect()] == [("SE", "Senior Level", 4)]
    assert sorted(r.ok for r in out.landing.collect()) == [False, True]
    assert (tmp_path / "work" / "report.md").exists()


def test_report_cells_escape_pipes_and_show_nulls(spark):
    from paylens.plans import report

    df = spark.createDataFrame(
        [("A | B", 2, None), (None, 1, 3.5), ("line\nbreak", 0, 1.0)], "job_title string, n bigint, x double"
    ).orderBy("n", ascending=False)
    lines = [r.line for r in report.table_lines(df, 1, "Caption").orderBy("line_no").collect()]
    assert lines[0] == "### Caption"
    assert lines[2] == "| job_title | n | x |"
    assert lines[4] == "| A \\| B | 2 | NULL |"
    assert lines[5] == "| NULL | 1 | 3.5 |"
    assert lines[6] == "| line break | 0 | 1.0 |"
    assert lines[-1] == ""


@pytest.fixture
def deliveries(spark, tmp_path):
    """A folder of tables: four valid rows and a bad one in 2022, three valid rows in 2024."""
    times = [dt.datetime(year, 5, 1, tzinfo=dt.timezone.utc) for year in (2022, 2024)]
    contents = [zipped(csv_bytes(4, bad_rows=1)), zipped(csv_bytes(3, "Analyst"))]
    rows = [(i, f"https://host/{i}.zip", t, 200, c) for i, (t, c) in enumerate(zip(times, contents, strict=True))]
    spark.createDataFrame(rows, ARCHIVE_SCHEMA).write.parquet(str(tmp_path / "tables" / "pay_archives.parquet"))
    return str(tmp_path / "tables")


def test_table_load_job(spark, deliveries):
    name = f"l_{uuid.uuid4().hex[:8]}"
    assert [tuple(r) for r in jobs.csv_table_load(spark, deliveries, name).collect()] == [(name, True, 7, 1)]
    table = spark.table(name)
    assert sorted(r[0] for r in table.groupBy("job_title").count().select("count").collect()) == [3, 4]
    assert len({r.id for r in table.collect()} - {None}) == 7


def test_reload_job_replaces_the_early_rows(spark, deliveries):
    assert [tuple(r) for r in jobs.table_reload(spark, deliveries).collect()] == [(1, True, 4, 4, 4), (2, False, 7, 7, 7)]


def test_row_ids_are_unique(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/pay_reports.parquet").count()
    assert [tuple(r) for r in jobs.row_id_assignment(spark, sf0001).collect()] == [(rows, rows, 0)]
