"""Streaming jobs on row files built by the test, fed in several micro-batches, with a
stop and a restart from the same checkpoint in the middle."""

import datetime as dt
import uuid
from collections import Counter

import pytest

from paylens.plans import salaries
from paylens.schema import REPORT_SCHEMA
from paylens.streaming import jobs as sj
from paylens.streaming.sources import report_stream
from tests.helpers import normalized

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def rows():
    """Made-up report rows: repeats, a corrected version, a late row, NULL keys."""
    out = []
    levels = ["SE", "MI", "EN", None, "se"]
    for i in range(60):
        sub = T0 + dt.timedelta(hours=3 * i)
        rec = sub + dt.timedelta(hours=1)
        out.append((1000 + i % 45, sub, rec, 2024, levels[i % 5], "FT", f"T{i % 7}" if i % 11 else None,
                    100 + i, "USD", 40000 + 3000 * i if i % 13 else None, "US", 0, "US", "M"))
    late_sub = T0 - dt.timedelta(days=30)
    out.append((5000, late_sub, T0 + dt.timedelta(days=9), 2024, "EX", "FT", "Late", 1, "USD", 99000, "US", 0, "US", "S"))
    out.append(out[3])
    fixed = list(out[5])
    fixed[2] = fixed[2] + dt.timedelta(days=3)
    fixed[9] = 123456
    out.append(tuple(fixed))
    return sorted(out, key=lambda r: r[2])


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    """(chunks of arrival-ordered rows, all rows as a frame, a scratch folder)."""
    base = tmp_path_factory.mktemp("stream")
    data = rows()
    chunks = [data[i : i + 13] for i in range(0, len(data), 13)]
    return chunks, spark.createDataFrame(data, REPORT_SCHEMA), base


def run_twice(spark, feed, start):
    """Half the files, run and stop; the other half, restart from the same checkpoint."""
    chunks, _, base = feed
    run = uuid.uuid4().hex[:8]
    src, ck = str(base / f"in-{run}"), str(base / f"ck-{run}")
    half = len(chunks) // 2
    for part in (chunks[:half], chunks[half:]):
        for chunk in part:
            spark.createDataFrame(chunk, REPORT_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        query = start(report_stream(spark, src, max_files_per_trigger=1), ck)
        query.awaitTermination()
        assert query.exception() is None


def test_append_ingest(spark, feed):
    out = str(feed[2] / f"t-{uuid.uuid4().hex[:6]}")
    run_twice(spark, feed, lambda s, ck: sj.start_report_ingest(s, out, ck))
    assert normalized(sj.read_report_table(spark, out).collect()) == normalized(feed[1].collect())


def test_level_counts(spark, feed):
    out = str(feed[2] / f"c-{uuid.uuid4().hex[:6]}")
    run_twice(spark, feed, lambda s, ck: sj.start_level_counts(s, out, ck))
    got = sj.read_snapshot(spark, out, sj.LEVEL_COUNTS_SCHEMA).collect()
    assert normalized(got) == normalized(salaries.experience_level_counts(feed[1]).collect())


def test_band_distribution(spark, feed):
    out = str(feed[2] / f"b-{uuid.uuid4().hex[:6]}")
    run_twice(spark, feed, lambda s, ck: sj.start_band_distribution(s, out, ck))
    got = sj.read_snapshot(spark, out, sj.BAND_SCHEMA).collect()
    assert normalized(got) == normalized(salaries.level_band_distribution(feed[1]).collect())


def test_top_titles(spark, feed):
    out = str(feed[2] / f"k-{uuid.uuid4().hex[:6]}")
    run_twice(spark, feed, lambda s, ck: sj.start_top_titles(s, out, ck, k=4))
    got = sj.read_snapshot(spark, out, sj.TOP_TITLES_SCHEMA).orderBy("count", ascending=False).collect()
    want = salaries.top_job_titles(feed[1], 4).collect()
    assert normalized(got) == normalized(want)


def test_daily_counts(spark, feed):
    out = str(feed[2] / f"d-{uuid.uuid4().hex[:6]}")
    run_twice(spark, feed, lambda s, ck: sj.start_daily_counts(s, out, ck))
    got = sj.read_snapshot(spark, out, sj.DAILY_SCHEMA).collect()
    from pyspark.sql import functions as F
    from paylens.functions.time import utc_date

    want = feed[1].groupBy(utc_date("submitted_at").alias("day"), "experience_level").agg(F.count(F.lit(1))).collect()
    assert normalized(got) == normalized(want)


def test_level_salary_stats(spark, feed):
    out = str(feed[2] / f"s-{uuid.uuid4().hex[:6]}")
    run_twice(spark, feed, lambda s, ck: sj.start_level_salary_stats(s, out, ck))
    got = sj.read_snapshot(spark, out, sj.STATS_SCHEMA).collect()
    assert normalized(got) == normalized(salaries.level_salary_stats(feed[1]).collect())


def test_late_quarantine(spark, feed):
    main, late = str(feed[2] / f"m-{uuid.uuid4().hex[:6]}"), str(feed[2] / f"l-{uuid.uuid4().hex[:6]}")
    run_twice(spark, feed, lambda s, ck: sj.start_late_quarantine(s, main, late, ck))
    got_late = sj.read_routed(spark, late, sj.LATE_SCHEMA).collect()
    assert normalized(got_late) == normalized(salaries.late_reports(feed[1]).collect())
    got_main = sj.read_routed(spark, main, REPORT_SCHEMA.simpleString()[7:-1].replace(":", " ")).count()
    assert got_main + len(got_late) == feed[1].count()


def test_rows_without_a_time_stay_in_the_main_table(spark, feed):
    main, late = str(feed[2] / f"m-{uuid.uuid4().hex[:6]}"), str(feed[2] / f"l-{uuid.uuid4().hex[:6]}")
    row = rows()[0]
    untimed = [(1, None, *row[2:]), (2, row[1], None, *row[3:]), (3, None, None, *row[3:])]
    run_twice(spark, ([untimed, [row]], *feed[1:]), lambda s, ck: sj.start_late_quarantine(s, main, late, ck))
    got = sj.read_routed(spark, main, REPORT_SCHEMA.simpleString()[7:-1].replace(":", " ")).collect()
    assert normalized(got) == normalized(spark.createDataFrame([*untimed, row], REPORT_SCHEMA).collect())
    assert sj.read_routed(spark, late, sj.LATE_SCHEMA).count() == 0


def test_watermarked_windows_finalise(spark, feed):
    out = str(feed[2] / f"w-{uuid.uuid4().hex[:6]}")
    run_twice(spark, feed, lambda s, ck: sj.start_watermarked_window_counts(s, out, ck, watermark="1 hour"))
    got = {(r.window_start.replace(tzinfo=dt.timezone.utc), r.experience_level): r["count"] for r in spark.read.parquet(out).collect()}
    # Two rows arrive days after their hour was written; the last hour is still open.
    late = dt.timedelta(days=2)
    in_time = [r for r in rows() if r[2] - r[1] < late]
    last = max(r[1] for r in in_time)
    assert got == Counter((r[1], r[4]) for r in in_time if r[1] < last)


def test_archive_ingest(spark, tmp_path):
    from paylens.schema import ARCHIVE_SCHEMA
    from paylens.sources import ingest
    from paylens.streaming.sources import archive_stream
    from tests.test_archives import CSV_A, CSV_B, zip_of

    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    batches = [
        [(1, "https://x/1.zip", t, 200, zip_of(("a.csv", CSV_A))), (2, "https://x/2.zip", t, 404, None)],
        [(3, "https://x/3.zip", t, 200, zip_of(("b.csv", CSV_B + b"2024,SE,FT,Bad,1,USD,n/a,US,0,US,M\n")))],
        [(4, "https://x/4.zip", t, 200, b"junk")],
    ]
    src, ck = str(tmp_path / "in"), str(tmp_path / "ck")
    roots = {k: str(tmp_path / k) for k in ("landing", "table", "quarantine", "outcomes")}
    for part in (batches[:1], batches[1:]):
        for b in part:
            spark.createDataFrame(b, ARCHIVE_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        q = sj.start_archive_ingest(
            archive_stream(spark, src, max_files_per_trigger=1),
            roots["landing"], roots["table"], roots["quarantine"], roots["outcomes"], ck,
        )
        q.awaitTermination()
    got = sj.read_batches(spark, roots["table"], sj.VALID_SCHEMA).collect()
    every = spark.createDataFrame([r for b in batches for r in b], ARCHIVE_SCHEMA)
    want, bad = ingest.validated_rows(every)
    assert normalized(got) == normalized(want.collect())
    assert sj.read_batches(spark, roots["quarantine"], sj.QUARANTINE_SCHEMA).count() == bad.count() == 1
    outcomes = {r.archive_id: r.ok for r in sj.read_batches(spark, roots["outcomes"], sj.OUTCOME_SCHEMA).collect()}
    assert outcomes == {1: True, 2: False, 3: True, 4: False}


def test_replayed_batch_replaces_its_output(spark, tmp_path):
    from paylens.streaming import snapshots

    root = str(tmp_path / "out")
    snapshots.write_batch(spark.range(5), root, 3)
    snapshots.write_batch(spark.range(2), root, 3)
    snapshots.write_batch(spark.range(1), root, 4)
    assert snapshots.committed_batches(root) == [3, 4]
    assert snapshots.read_all(spark, root, "id bigint").count() == 3
    assert snapshots.read_latest(spark, root, "id bigint", before=4).count() == 2


def test_watermark_drops_rows_for_finalised_windows(spark, tmp_path):
    base = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)

    def rec(i, sub):
        return (i, sub, sub, 2024, "SE", "FT", "A", 1, "USD", 100000, "US", 0, "US", "M")

    first = [rec(1, base), rec(2, base + dt.timedelta(minutes=10)), rec(3, base + dt.timedelta(hours=5))]
    # Arrives after the watermark (latest submission minus one hour) has passed 00:00-01:00.
    late = [rec(4, base + dt.timedelta(minutes=20)), rec(5, base + dt.timedelta(hours=9))]
    src, ck, out = str(tmp_path / "in"), str(tmp_path / "ck"), str(tmp_path / "out")
    for batch in (first, late):
        spark.createDataFrame(batch, REPORT_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        q = sj.start_watermarked_window_counts(report_stream(spark, src, max_files_per_trigger=1), out, ck, watermark="1 hour")
        q.awaitTermination()
    got = {(r.window_start.replace(tzinfo=None), r["count"]) for r in spark.read.parquet(out).collect()}
    first_hour = base.replace(tzinfo=None)
    assert got == {(first_hour, 2), (first_hour + dt.timedelta(hours=5), 1)}


def test_monthly_arrivals(spark, feed):
    out = str(feed[2] / f"a-{uuid.uuid4().hex[:6]}")
    run_twice(spark, feed, lambda s, ck: sj.start_monthly_arrivals(s, out, ck))
    got = sj.read_snapshot(spark, out, sj.ARRIVALS_SCHEMA).collect()
    assert normalized(got) == normalized(salaries.monthly_arrivals(feed[1]).collect())
