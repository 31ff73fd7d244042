"""Groups of people whose pay their single answers do not explain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from paylens.operators.keys import attach_to_rows, semi_join
from paylens.plans.comparisons import CODED_FACTORS, explained, pay_model

# A segment: its title, if it has one (a list of none or one, which may be NULL), and the
# places of its other answers in the model's list of values.
_SEGMENT = ["title", "at"]
_RESULT = "rank int, factor string, value string, n bigint, score double, pay_multiple double"


def unusual_segments(df: DataFrame, least: int = 5, most: int = 20) -> DataFrame:
    """(rank, factor, value, n, score, pay_multiple): the combinations of answers whose pay
    departs most from what the answers suggest one by one, with one line per answer.

    A row's surprise is its log salary less the value of
    :func:`~paylens.plans.comparisons.pay_model`. Segments hold two or more answers and at least ``least`` rows;
    NULL is an answer. The score is the absolute sum of the surprises over the square root
    of the rows, so that neither size nor distance alone decides. Of segments that contain
    each other only the first counts; ``most`` are returned. Ties go to fewer answers, then
    to the lowest (factor, value) pairs. Rows without a positive salary take no part.
    """
    model = pay_model(df)
    if model is None:
        return df.sparkSession.createDataFrame([], _RESULT)
    cells = attach_to_rows(model.cells, model.titles.select("job_title", "effect"), ["job_title"])
    surprise = F.col("y") - F.col("n") * (explained(model.effects) + F.col("effect"))
    segments = _frequent(cells.select("job_title", "at", "n", surprise.alias("surprise")), least)

    pair = "array<struct<factor:string,value:string>>"
    values = F.array(*[F.struct(F.lit(r.factor), F.lit(r.value)) for r in model.coded]).cast(pair)
    titles = F.transform("title", lambda t: F.struct(F.lit("job_title"), t)).cast(pair)
    answers = F.array_sort(F.concat(F.transform("at", lambda i: values[i]), titles))
    scored = segments.where(F.size("title") + F.size("at") > 1).select(
        answers.alias("answers"),
        "n",
        F.round(F.abs("surprise") / F.sqrt("n"), 4).alias("score"),
        F.exp(F.col("surprise") / F.col("n")).alias("pay_multiple"),
    )
    found = _first_of_kind(scored.checkpoint(), most)
    lines = [(rank, a.factor, a.value, s.n, s.score, s.pay_multiple) for rank, s in enumerate(found, 1) for a in s.answers]
    return df.sparkSession.createDataFrame(lines, _RESULT)


def _frequent(cells: DataFrame, least: int) -> DataFrame:
    """(title, at, n, surprise) of all segments with at least ``least`` rows.

    Segments grow by one answer at a time, in a fixed order of factors, and only those that
    are frequent themselves grow on. Each carries just the answers that it can still take
    (``later``), so combinations that differ elsewhere are added up before they are shuffled.
    """
    none = F.array().cast("array<int>")
    titled = cells.select(F.array("job_title").alias("title"), none.alias("at"), F.col("at").alias("later"), "n", "surprise")
    untitled = cells.select(F.array().cast("array<string>").alias("title"), none.alias("at"), F.col("at").alias("later"), "n", "surprise")
    grown = titled.union(_with_one_more(untitled))
    found = None
    for _ in range(len(CODED_FACTORS) + 1):
        rows = _added_up(grown, [*_SEGMENT, "later"]).checkpoint()
        frequent = _added_up(rows, _SEGMENT).where(F.col("n") >= least).checkpoint()
        found = frequent if found is None else found.union(frequent)
        grown = _with_one_more(semi_join(rows, frequent, _SEGMENT))
    return found


def _added_up(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("surprise").alias("surprise"))


def _with_one_more(rows: DataFrame) -> DataFrame:
    """Every segment with each of its ``later`` answers added."""
    each = rows.select("*", F.posexplode("later").alias("_i", "_next"))
    after = F.slice("later", F.col("_i") + 2, F.size("later"))
    return each.select("title", F.concat("at", F.array("_next")).alias("at"), after.alias("later"), "n", "surprise")


def _first_of_kind(segments: DataFrame, most: int, at_once: int = 1000) -> list[Row]:
    """The ``most`` best segments of which none contains another.

    They are read from the top, ``at_once`` at a time. All those read are taken or contain,
    or are contained in, a taken one, so the next read starts behind them.
    """
    taken, left = [], segments
    while True:
        best = left.orderBy(F.desc("score"), F.size("answers"), "answers").limit(at_once).collect()
        for s in best:
            own = set(s.answers)
            if len(taken) < most and not any(own <= set(t.answers) or own >= set(t.answers) for t in taken):
                taken.append(s)
        if len(taken) == most or len(best) < at_once:
            return taken
        left = segments
        for t in taken:
            left = left.where(~_nested(t.answers))


def _nested(answers: list[Row]) -> Column:
    """Whether a segment contains ``answers`` or is contained in them."""
    other = F.array(*[F.struct(F.lit(a.factor).alias("factor"), F.lit(a.value).cast("string").alias("value")) for a in answers])
    return F.size(F.array_intersect("answers", other)) == F.least(F.size("answers"), F.lit(len(answers)))
