"""Answers followed until they are corrected or settled, against plain Python over all rows."""

import datetime as dt
from collections import defaultdict

import pytest

from paylens.schema import REPORT_SCHEMA
from paylens.streaming import corrections
from paylens.streaming.sources import report_stream

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
WAIT = dt.timedelta(90)


def instants(rows):
    """Per answer: its arrivals in order, the greatest row of each instant, NULL lowest."""
    held = defaultdict(dict)
    for r in rows:
        order = tuple((v is not None, v) for i, v in enumerate(r) if i not in (0, 2))
        held[r[0]][r[2]] = max(held[r[0]].get(r[2], order), order)
    return {i: sorted(v.items()) for i, v in held.items()}


def outcomes(rows):
    out = []
    for number, arrivals in instants(rows).items():
        first, content = arrivals[0]
        later = [at for at, row in arrivals if row != content and at <= first + WAIT]
        out.append((number, first, "corrected", later[0]) if later else (number, first, "settled", first + WAIT))
    return sorted(out)


def pairs(rows):
    out = []
    for number, arrivals in instants(rows).items():
        for at, row in arrivals:
            if not any(at - WAIT <= other < at for other, _ in arrivals):
                found = [(number, at, row[7][1], t, r[7][1]) for t, r in arrivals if at < t <= at + WAIT and r != row]
                out += found or [(number, at, row[7][1], None, None)]
    return sorted(out, key=str)


def made_up_reports(rng):
    """Repeats, corrections before, at and after the limit, and different rows of one instant."""
    rows = []
    for number in range(70):
        at = START + dt.timedelta(hours=rng.randrange(24 * 120), microseconds=rng.randrange(10**6))
        for _ in range(rng.randrange(1, 6)):
            usd = rng.choice([None, 50_000, 60_000])
            rows.append((number, START, at, 2024, rng.choice(["SE", None, "é"]), "FT", "T", 1, "USD", usd, "US", 0, "US", "M"))
            at += rng.choice([dt.timedelta(0), dt.timedelta(0), dt.timedelta(30), WAIT, WAIT + dt.timedelta(microseconds=1), dt.timedelta(200)])
    return sorted(rows, key=lambda r: r[2])


def clock(days):
    """A row far in the future, so that the time of the data passes every wait."""
    return -1, START, START + dt.timedelta(days), *[None] * 11


@pytest.mark.parametrize(
    "start, read, expected",
    [(corrections.start_correction_watch, corrections.read_outcomes, outcomes), (corrections.start_correction_pairs, corrections.read_pairs, pairs)],
    ids=["watch", "pairs"],
)
def test_every_result_appears_once_across_restarts(spark, tmp_path, rng, start, read, expected):
    rows = made_up_reports(rng)
    source, table, checkpoint = (str(tmp_path / name) for name in ("source", "table", "checkpoint"))
    seen = []
    for part in (rows[:60], rows[60:61], rows[61:], [clock(3000)], [clock(4000)]):
        spark.createDataFrame(part, REPORT_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        start(report_stream(spark, source), table, checkpoint).awaitTermination()
        seen.append(read(spark, table).where("report_id >= 0").count())
    utc = lambda v: v.replace(tzinfo=dt.timezone.utc) if isinstance(v, dt.datetime) else v
    got = [tuple(map(utc, r)) for r in read(spark, table).where("report_id >= 0").collect()]
    assert sorted(got, key=str) == sorted(expected(rows), key=str)
    assert 0 < seen[0] < seen[-1]  # results come while the stream runs


@pytest.mark.parametrize("start", [corrections.start_correction_watch, corrections.start_correction_pairs], ids=["watch", "pairs"])
def test_each_arrival_is_stored_once_however_many_batches_follow(spark, tmp_path, rng, start):
    rows = made_up_reports(rng)
    source, table, checkpoint = (str(tmp_path / name) for name in ("source", "table", "checkpoint"))
    for part in (rows[:40], rows[40:], [clock(3000)]):
        spark.createDataFrame(part, REPORT_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        start(report_stream(spark, source), table, checkpoint).awaitTermination()
    kept = spark.read.parquet(f"{table}/arrivals").select("report_id", "received_at")
    assert kept.count() == kept.distinct().count() >= 70


def test_small_micro_batches_are_not_dealt_out_in_many_files(spark, tmp_path, rng):
    source, table, checkpoint = (str(tmp_path / name) for name in ("source", "table", "checkpoint"))
    spark.createDataFrame(made_up_reports(rng), REPORT_SCHEMA).coalesce(1).write.parquet(source)
    corrections.start_correction_watch(report_stream(spark, source), table, checkpoint).awaitTermination()
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) > 2
    for output in ("results", "arrivals"):
        assert 1 <= len(list((tmp_path / "table" / output).glob("batch=*/*.parquet"))) <= 2
