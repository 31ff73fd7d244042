"""Following survey answers until they are corrected or settled.

Both jobs read report rows as they arrive and take their time from ``received_at``. Of different
rows of an answer that arrive at one instant, the greatest counts, so the rows of the latest
instants wait until no more can follow. All others are kept once, beside the results. A
micro-batch looks only at its own rows and at those kept of the ``days`` before it, and adds the
results that became certain with it. Every output belongs to its micro-batch, so a repeated one
replaces its own, and every result appears exactly once, also across restarts.

Time is the time of the data: waiting ends when rows arrive that are late enough.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StructField, StructType
from pyspark.sql.window import Window

from paylens.functions.time import MICROS_PER_DAY
from paylens.schema import REPORT_COLUMNS, REPORT_SCHEMA
from paylens.session import checkpoint_root
from paylens.streaming import snapshots

OUTCOME_SCHEMA = "report_id bigint, first_received_at timestamp, outcome string, decided_at timestamp"
PAIR_SCHEMA = "report_id bigint, first_received_at timestamp, first_usd bigint, corrected_at timestamp, corrected_usd bigint"
# Rows may arrive in any order within this time, in microseconds.
ARRIVAL_DELAY = 1_000_000
# Earlier than any row, with room for subtraction.
_NEVER = -(2**62)

_KEPT_SCHEMA = StructType([*REPORT_SCHEMA.fields, StructField("begins", BooleanType())])

# Arrivals (report_id, first_at, first_usd, at, usd, differs) and the times after which and up
# to which results became certain; gives these results. An arrival comes with its first version,
# and ``differs`` tells whether it corrects that one in time.
Results = Callable[[DataFrame, int, int], DataFrame]


def start_correction_watch(
    stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None, days: int = 90
) -> StreamingQuery:
    """Append one outcome per answer, when it is decided: ``corrected`` at the first arrival
    within ``days`` that differs from the first version, or ``settled`` after ``days`` without one.

    Rows that arrive later change nothing.
    """
    wait = days * MICROS_PER_DAY

    def outcomes(arrivals: DataFrame, after: int, now: int) -> DataFrame:
        answers = arrivals.groupBy("report_id", "first_at").agg(F.min(F.when(F.col("differs"), F.col("at"))).alias("corrected"))
        settled = F.col("corrected").isNull() & (F.col("first_at") + wait).between(after + 1, now)
        return answers.where(settled | (F.col("corrected") > after)).select(
            "report_id",
            F.timestamp_micros("first_at").alias("first_received_at"),
            F.when(settled, "settled").otherwise("corrected").alias("outcome"),
            F.timestamp_micros(F.coalesce("corrected", F.col("first_at") + wait)).alias("decided_at"),
        )

    return _followed(stream, table_path, checkpoint, trigger, wait, outcomes, again=False)


def start_correction_pairs(
    stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None, days: int = 90
) -> StreamingQuery:
    """Append each first version with every correction that follows within ``days``, as these
    arrive, or alone after ``days`` without any.

    A first version is an arrival with no other in the ``days`` before it.
    """
    wait = days * MICROS_PER_DAY

    def pairs(arrivals: DataFrame, after: int, now: int) -> DataFrame:
        first = ["report_id", "first_at", "first_usd"]
        corrected = arrivals.where(F.col("differs") & (F.col("at") > after)).select(*first, "at", "usd")
        alone = arrivals.groupBy(*first).agg(F.max("differs").alias("corrected")).where(~F.col("corrected"))
        alone = alone.where((F.col("first_at") + wait).between(after + 1, now))
        none = F.lit(None).cast("long")
        return corrected.union(alone.select(*first, none, none)).select(
            "report_id",
            F.timestamp_micros("first_at").alias("first_received_at"),
            "first_usd",
            F.timestamp_micros("at").alias("corrected_at"),
            F.col("usd").alias("corrected_usd"),
        )

    return _followed(stream, table_path, checkpoint, trigger, wait, pairs, again=True)


def read_outcomes(spark: SparkSession, table_path: str) -> DataFrame:
    return snapshots.read_all(spark, f"{table_path}/results", OUTCOME_SCHEMA)


def read_pairs(spark: SparkSession, table_path: str) -> DataFrame:
    return snapshots.read_all(spark, f"{table_path}/results", PAIR_SCHEMA)


def _followed(
    stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None, wait: int, results: Results, again: bool
) -> StreamingQuery:
    """Append ``results`` of every micro-batch. With ``again``, an answer has a new first version
    after ``wait`` without arrivals, else only one for good."""
    checkpoint_root(stream.sparkSession)
    others = [c for c in REPORT_COLUMNS if c not in ("report_id", "received_at")]
    at = F.unix_micros("received_at")
    in_turn = Window.partitionBy("report_id").orderBy("at")

    def follow(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        waiting = snapshots.read_latest(spark, f"{table_path}/waiting", REPORT_SCHEMA, before=batch_id)
        # The latest row of all always waits.
        latest = waiting.agg(F.max(at)).first()[0]
        after = _NEVER if latest is None else latest - ARRIVAL_DELAY
        rows = batch.select(*REPORT_COLUMNS).where(at > after).unionByName(waiting)
        latest = rows.agg(F.max(at)).first()[0]
        if latest is None:
            return
        now = latest - ARRIVAL_DELAY

        kept = snapshots.read_all(spark, f"{table_path}/arrivals", _KEPT_SCHEMA, before=batch_id)
        new = rows.where(at <= now).groupBy("report_id", "received_at").agg(F.max(F.struct(*others)).alias("row"))
        if not again:
            decided = kept.where(F.col("begins") & (at <= after - wait)).select("report_id")
            new = new.join(decided, "report_id", "left_anti")
        recent = kept.where(at > after - wait).select("report_id", "received_at", F.struct(*others).alias("row"), "begins")
        before = F.lag("at").over(in_turn)
        begins = before.isNull() | (F.col("at") > before + wait) if again else before.isNull()
        first = F.last(F.when(F.col("begins"), F.struct("at", "row")), ignorenulls=True).over(in_turn)
        # In a stream, cached rows stay in all shuffle partitions however few they are, and
        # every output would get as many files. A checkpoint has as many as the rows need.
        arrivals = (
            new.withColumn("begins", F.lit(None).cast("boolean"))
            .unionByName(recent)
            .withColumn("at", at)
            .withColumn("begins", F.coalesce("begins", begins))
            .withColumn("first", first)
            .checkpoint()
        )
        told = arrivals.where("first is not null").select(
            "report_id",
            F.col("first.at").alias("first_at"),
            F.col("first.row.salary_in_usd").alias("first_usd"),
            "at",
            F.col("row.salary_in_usd").alias("usd"),
            ((F.col("at") <= F.col("first.at") + wait) & ~F.col("row").eqNullSafe(F.col("first.row"))).alias("differs"),
        )
        snapshots.write_batch(results(told, after, now), f"{table_path}/results", batch_id)
        snapshots.write_batch(arrivals.where(F.col("at") > after).select("report_id", "received_at", "row.*", "begins"), f"{table_path}/arrivals", batch_id)
        snapshots.write_batch(rows.where(at > now), f"{table_path}/waiting", batch_id)

    writer = stream.writeStream.foreachBatch(follow).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
