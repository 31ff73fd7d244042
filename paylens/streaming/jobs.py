"""Streaming jobs: ingest, routing, upserts and running aggregates.

Each ``start_*`` function builds a streaming query from a source DataFrame (see
:mod:`paylens.streaming.sources`), starts it with the given checkpoint folder and trigger
and returns the :class:`StreamingQuery`. Each ``read_*`` function reads the job's current
result. Outputs are exactly-once: the Parquet file sink for plain appends, and
batch-id-keyed folders (:mod:`paylens.streaming.snapshots`) for ``foreachBatch`` sinks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paylens.functions.bands import salary_band
from paylens.functions.numeric import round2
from paylens.functions.time import delay_hours, delay_micros, utc_date, utc_month
from paylens.operators.aggregates import share_of_group, stats_from_counts, top_k
from paylens.operators.keys import ROWS_PER_TASK
from paylens.plans.quality import greatest_versions, latest_versions
from paylens.schema import REPORT_COLUMNS, REPORT_SCHEMA
from paylens.sources import archives, survey_csv
from paylens.streaming import snapshots

LATE_AFTER_DAYS = 7
TOP_TITLES = 20


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


# --- append ingest -----------------------------------------------------------------


def start_report_ingest(stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every arriving row unchanged to the Parquet table at ``table_path``."""
    writer = stream.select(*REPORT_COLUMNS).writeStream.format("parquet").option("path", table_path).outputMode("append")
    return _start(writer, checkpoint, trigger)


def read_report_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Rows committed by the ingest job (the file sink's log excludes unfinished files)."""
    return spark.read.schema(REPORT_SCHEMA).parquet(table_path)


# --- routing late rows -------------------------------------------------------------

LATE_SCHEMA = "report_id bigint, submitted_at timestamp, received_at timestamp, delay_hours double"


def start_late_quarantine(
    stream: DataFrame,
    main_root: str,
    late_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    late_after_days: int = LATE_AFTER_DAYS,
) -> StreamingQuery:
    """Route rows submitted more than ``late_after_days`` before arrival to the late table.

    Every row goes to exactly one table; on-time rows are kept unchanged, late rows carry
    their delay in hours. Rows without one of the two times count as on time.
    """
    limit = late_after_days * 86_400_000_000
    is_late = F.coalesce(delay_micros("submitted_at", "received_at") > limit, F.lit(False))

    def route(batch: DataFrame, batch_id: int) -> None:
        snapshots.write_batch(batch.where(~is_late).select(*REPORT_COLUMNS), main_root, batch_id)
        late = batch.where(is_late).select(
            "report_id", "submitted_at", "received_at", delay_hours("submitted_at", "received_at").alias("delay_hours")
        )
        snapshots.write_batch(late, late_root, batch_id)

    return _start(stream.writeStream.foreachBatch(route), checkpoint, trigger)


def read_routed(spark: SparkSession, root: str, schema: str) -> DataFrame:
    return snapshots.read_all(spark, root, schema)


# --- running aggregates ------------------------------------------------------------

LEVEL_COUNTS_SCHEMA = "experience_level string, count bigint"


def start_level_counts(stream: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running row count per experience level; a snapshot after every micro-batch."""
    counts = stream.groupBy("experience_level").agg(F.count(F.lit(1)).alias("count"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        snapshots.write_batch(batch.select("experience_level", "count"), out_root, batch_id)

    return _start(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, trigger)


BAND_SCHEMA = (
    "experience_level string, salary_range string, count bigint, avg_salary double, "
    "salary_stddev double, pct_of_level double"
)


def start_band_distribution(stream: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running level-by-band distribution; shares and rounding are applied per snapshot."""
    state = stream.withColumn("salary_range", salary_band("salary_in_usd")).groupBy(
        "experience_level", "salary_range"
    ).agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("salary_in_usd").alias("_mean"),
        F.stddev_samp("salary_in_usd").alias("_sd"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        shaped = batch.select(
            "experience_level", "salary_range", "count", round2("_mean").alias("avg_salary"), round2("_sd").alias("salary_stddev")
        )
        snapshots.write_batch(share_of_group(shaped, "count", ["experience_level"], "pct_of_level"), out_root, batch_id)

    return _start(state.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, trigger)


TOP_TITLES_SCHEMA = "job_title string, count bigint"


def start_top_titles(
    stream: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None, k: int = TOP_TITLES
) -> StreamingQuery:
    """Running top ``k`` titles by rows (ties by title), from counts kept for every title.

    The state holds every title's count; each micro-batch emits only the titles whose
    count changed (update mode). Counts never decrease, so the new top ``k`` is the top
    ``k`` of the previous top ``k`` together with the changed titles.
    """
    counts = stream.groupBy("job_title").agg(F.count(F.lit(1)).alias("count"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = snapshots.read_latest(spark, out_root, TOP_TITLES_SCHEMA, before=batch_id)
        merged = batch.select("job_title", "count").unionByName(previous).groupBy("job_title").agg(
            F.max("count").alias("count")
        )
        top = top_k(merged, [F.desc("count"), F.asc_nulls_first("job_title")], k)
        snapshots.write_batch(top, out_root, batch_id)

    return _start(counts.writeStream.outputMode("update").foreachBatch(publish), checkpoint, trigger)


DAILY_SCHEMA = "day date, experience_level string, count bigint"


def start_daily_counts(stream: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Rows per UTC submission day and level. No watermark: late rows update old days."""
    counts = stream.groupBy(utc_date("submitted_at").alias("day"), "experience_level").agg(
        F.count(F.lit(1)).alias("count")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        snapshots.write_batch(batch.select("day", "experience_level", "count"), out_root, batch_id)

    return _start(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, trigger)


WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, experience_level string, count bigint"


def start_watermarked_window_counts(
    stream: DataFrame,
    out_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    window: str = "1 hour",
    watermark: str = "2 days",
) -> StreamingQuery:
    """Hourly submission counts per level, finalised by a watermark on ``submitted_at``.

    A window is written once the watermark (latest submission seen minus ``watermark``)
    passes its end; rows for windows already finalised are dropped, as Spark's
    watermark semantics define.
    """
    counts = (
        stream.withWatermark("submitted_at", watermark)
        .groupBy(F.window("submitted_at", window), "experience_level")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "experience_level",
            "count",
        )
    )
    writer = counts.writeStream.format("parquet").option("path", out_path).outputMode("append")
    return _start(writer, checkpoint, trigger)


ARRIVALS_SCHEMA = "month date, rows bigint, answers bigint, late bigint"


def start_monthly_arrivals(
    stream: DataFrame,
    out_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    late_after_days: int = LATE_AFTER_DAYS,
) -> StreamingQuery:
    """Ingest monitoring kept current: per UTC arrival month, rows, distinct answers and
    rows received more than ``late_after_days`` after submission.

    The state holds the (month, report_id) pairs seen so far, which makes the count of
    answers exact. A micro-batch passes on only its own rows and the answers new in it, and
    adds them to the previous snapshot.
    """
    limit = late_after_days * 86_400_000_000
    late = F.coalesce((delay_micros("submitted_at", "received_at") > limit).cast("long"), F.lit(0))
    dated = stream.withColumn("month", utc_month("received_at"))
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    rows = dated.select("month", one.alias("rows"), none.alias("answers"), late.alias("late"))
    new_answers = dated.select("month", "report_id").dropDuplicates(["month", "report_id"])
    changes = rows.union(new_answers.select("month", none, one, none))

    def publish(batch: DataFrame, batch_id: int) -> None:
        previous = snapshots.read_latest(batch.sparkSession, out_root, ARRIVALS_SCHEMA, before=batch_id)
        months = batch.unionByName(previous).groupBy("month").agg(*[F.sum(c).alias(c) for c in ("rows", "answers", "late")])
        snapshots.write_batch(months, out_root, batch_id)

    return _start(changes.writeStream.outputMode("append").foreachBatch(publish), checkpoint, trigger)


STATS_SCHEMA = "experience_level string, mean double, median bigint, min bigint, max bigint"


def start_level_salary_stats(stream: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running per-level mean, exact median, min and max of salary.

    The state is the count of every (level, salary) pair, which is all an exact median
    needs; each snapshot derives the statistics from those counts.
    """
    counts = stream.groupBy("experience_level", "salary_in_usd").agg(F.count(F.lit(1)).alias("n"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        snapshots.write_batch(stats_from_counts(batch, "experience_level", "salary_in_usd"), out_root, batch_id)

    return _start(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, trigger)


# --- upserts -----------------------------------------------------------------------


# So many runs of one level are merged into a run of the next.
RUNS_PER_LEVEL = 8


def start_latest_versions(
    stream: DataFrame,
    table_path: str,
    checkpoint: str,
    buckets: int,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Upsert arriving rows into a table keyed by ``report_id``, keeping current versions.

    The table is a few runs, each with one row per ``report_id`` (greatest ``received_at``,
    then greatest row). A micro-batch adds its rows as a new run. Every eighth one merges
    them with the runs of the seven before it, every 64th also with the seven larger runs made
    that way, and so on. So a row is written again only a few times, however many
    micro-batches follow, and readers merge few runs. A manifest that names the current runs
    is written last and makes them visible, so a stop at any point leaves the table as it was,
    and the replayed batch starts from that state.

    A run has ``buckets`` files by hash of ``report_id``, or more if these would get large.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        runs, level = _runs(spark, table_path, before=batch_id), 0
        while sum(r.level == level for r in runs) == RUNS_PER_LEVEL - 1:
            level += 1
        rows = batch.select(*REPORT_COLUMNS)
        arrived = rows.count()
        if not arrived:
            return
        merged = _read_runs(spark, table_path, [r for r in runs if r.level < level])
        files = max(buckets, -(-(arrived + merged.count()) // ROWS_PER_TASK))
        run = greatest_versions(rows.unionByName(merged).repartition(files, "report_id"))
        run.write.mode("overwrite").parquet(snapshots.batch_folder(f"{table_path}/data", batch_id))
        current = [(r.version, r.level) for r in runs if r.level >= level] + [(batch_id, level)]
        snapshots.write_batch(spark.createDataFrame(current, _RUNS_SCHEMA).coalesce(1), f"{table_path}/manifest", batch_id)

    return _start(stream.writeStream.foreachBatch(merge), checkpoint, trigger)


_RUNS_SCHEMA = "version bigint, level int"


def _runs(spark: SparkSession, table_path: str, before: int | None = None) -> list[Row]:
    """The current runs: the micro-batch that wrote each, and its level."""
    return snapshots.read_latest(spark, f"{table_path}/manifest", _RUNS_SCHEMA, before).collect()


def _read_runs(spark: SparkSession, table_path: str, runs: list[Row]) -> DataFrame:
    if not runs:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return spark.read.schema(REPORT_SCHEMA).parquet(*[snapshots.batch_folder(f"{table_path}/data", r.version) for r in runs])


def read_upsert_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The upserted table: one current row per ``report_id``."""
    runs = _runs(spark, table_path)
    rows = _read_runs(spark, table_path, runs)
    return latest_versions(rows) if len(runs) > 1 else rows


# --- archive ingest ----------------------------------------------------------------

VALID_SCHEMA = (
    "archive_id bigint, line_no bigint, work_year int, experience_level string, employment_type string, "
    "job_title string, salary bigint, salary_currency string, salary_in_usd bigint, employee_residence string, "
    "remote_ratio int, company_location string, company_size string"
)
QUARANTINE_SCHEMA = "archive_id bigint, line_no bigint, raw_line string, error string"
OUTCOME_SCHEMA = archives.LANDING_SCHEMA


def start_archive_ingest(
    stream: DataFrame,
    landing: str,
    table_root: str,
    quarantine_root: str,
    outcomes_root: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Land, validate and append newly arriving archives.

    Per micro-batch: chosen members are landed (one outcome row per archive), parsed,
    valid rows appended to the table and invalid rows and failed archives recorded, all
    under batch-id-keyed folders so a replayed batch replaces its own output.
    """

    def ingest(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("archive_id", "http_status", "content")
        outcome = archives.extract_and_land(rows, landing)
        snapshots.write_batch(outcome, outcomes_root, batch_id)
        parsed = survey_csv.parse_archives(rows)
        parsed = parsed.checkpoint(eager=True)
        valid, bad = survey_csv.split(parsed)
        snapshots.write_batch(valid, table_root, batch_id)
        snapshots.write_batch(bad, quarantine_root, batch_id)

    return _start(stream.writeStream.foreachBatch(ingest), checkpoint, trigger)


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    return snapshots.read_all(spark, root, schema)


def read_snapshot(spark: SparkSession, root: str, schema: str) -> DataFrame:
    return snapshots.read_latest(spark, root, schema)
