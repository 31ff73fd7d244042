"""Fair comparisons of pay: with one's closest peers, and factor by factor."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.operators.keys import attach_to_rows
from paylens.operators.quantiles import exact_quantiles_from_counts
from paylens.plans.quality import latest_versions
from paylens.session import checkpoint_root, ship_package

_PEERS = ["job_title", "experience_level", "company_location"]
# What peers have in common, closest first.
PEER_GROUPS = (_PEERS, _PEERS[:2], _PEERS[1:], _PEERS[1:2], [])


def peer_pay(df: DataFrame, least: int = 5) -> DataFrame:
    """Every current salary beside the median of the closest peer group with ``least`` rows.

    Salaries are counted per combination of answers once; each count then enters all of its
    peer groups, so no raw row is repeated.
    """
    checkpoint_root(df.sparkSession)
    rows = latest_versions(df).where("salary_in_usd is not null").select("report_id", "salary_in_usd", *_PEERS).checkpoint()
    counts = rows.groupBy(*_PEERS, "salary_in_usd").agg(F.count("*").alias("_n"))
    nothing = F.lit(None).cast("string")
    groups = F.explode(
        F.array(*[F.struct(F.lit(i).alias("peer_group"), *[(F.col(c) if c in g else nothing).alias(f"_{c}") for c in _PEERS]) for i, g in enumerate(PEER_GROUPS, 1)])
    )
    keys = ["peer_group", *[f"_{c}" for c in _PEERS]]
    members = counts.select(groups.alias("_g"), "salary_in_usd", "_n").select("_g.*", "salary_in_usd", "_n")
    members = members.groupBy(*keys, "salary_in_usd").agg(F.sum("_n").alias("_n"))
    medians = exact_quantiles_from_counts(members, keys, "salary_in_usd", "_n", [0.5], ["peer_median"], count_name="peers")
    usable = medians.where((F.col("peers") >= least) | (F.col("peer_group") == len(PEER_GROUPS)))

    own = counts.select(*_PEERS).distinct()
    offered = attach_to_rows(own.select("*", groups.alias("_g")).select(*_PEERS, "_g.*"), usable, keys)
    closest = offered.groupBy(*_PEERS).agg(F.min(F.struct("peer_group", "peers", "peer_median")).alias("_c")).select(*_PEERS, "_c.*")
    ratio = F.when(F.col("peer_median") != 0, F.col("salary_in_usd") / F.col("peer_median"))
    return attach_to_rows(rows, closest, _PEERS).select(
        "report_id", "salary_in_usd", "peer_group", "peers", "peer_median", ratio.alias("pay_ratio")
    )


# Answers with few distinct values. Titles, of which there is no end, are handled apart.
CODED_FACTORS = ("work_year", "experience_level", "employment_type", "remote_ratio", "company_location", "company_size")


@dataclass(frozen=True)
class PayModel:
    """What single answers do to the logarithm of pay.

    ``cells`` (job_title, at, n, y): rows and summed log pay, less the overall mean, of every
    combination of answers. ``at`` holds the places of its ``CODED_FACTORS`` in ``coded``,
    which lists (factor, value, n, y) in order; ``effects`` are theirs. ``titles``
    (job_title, n, effect) has one line per title.
    """

    cells: DataFrame
    coded: list
    effects: np.ndarray
    titles: DataFrame


def pay_model(df: DataFrame, least_title_rows: int = 5) -> PayModel | None:
    """Least squares on the logarithm of the salary, with one effect for every value of every
    factor. None without positive salaries.

    Titles are eliminated from the equations first: each title's effect follows
    from the mean of its own rows. What remains is one small system for the values of
    ``CODED_FACTORS``, summed up by the executors and solved exactly. Where several fits are equally
    good, the one with the smallest effects over all rows is taken. Titles with fewer than
    ``least_title_rows`` rows count as NULL.

    The system has one row for each distinct coded value (years, levels, countries), so
    it stays small however many rows and titles there are.
    """
    spark = df.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    factors = [*CODED_FACTORS, "job_title"]
    text = [F.col(c).cast("string").alias(c) for c in factors]
    cells = df.where("salary_in_usd > 0").select(*text, F.log("salary_in_usd").alias("_y")).groupBy(*factors)
    cells = cells.agg(F.count("*").alias("n"), F.sum("_y").alias("y")).checkpoint()
    frequent = cells.groupBy("job_title").agg(F.sum("n").alias("_rows"))
    named = F.when(F.col("_rows") >= least_title_rows, F.col("job_title"))
    cells = attach_to_rows(cells, frequent, ["job_title"]).withColumn("job_title", named)

    values = cells.select(F.explode(F.array(*[F.struct(F.lit(c).alias("factor"), F.col(c).alias("value")) for c in CODED_FACTORS])).alias("v"), "n", "y")
    coded = values.groupBy("v.factor", "v.value").agg(F.sum("n").alias("n"), F.sum("y").alias("y")).orderBy("factor", "value").collect()
    if not coded:
        return None
    mean = sum(r.y for r in coded) / sum(r.n for r in coded)
    cells = cells.withColumn("y", F.col("y") - mean * F.col("n")).mapInArrow(_numbered(coded), "job_title string, at array<int>, n long, y double").checkpoint()

    # Both sums hold the salaries as one more column beside the values.
    size = len(coded)
    per_cell = cells.select(F.concat("at", F.array(F.lit(size))).alias("at"), F.concat(F.array_repeat(F.col("n").cast("double"), len(CODED_FACTORS)), F.array("y")).alias("x"), "n")
    held = cells.select("job_title", F.explode("at").alias("at"), "n").groupBy("job_title", "at").agg(F.sum("n").cast("double").alias("x"))
    totals = cells.groupBy("job_title").agg(F.sum("y").alias("x"), F.sum("n").alias("n"))
    held = held.select("job_title", "at", "x", F.lit(None).cast("long").alias("n")).union(totals.select("job_title", F.lit(size), "x", "n"))
    per_title = held.groupBy("job_title").agg(F.collect_list(F.struct("at", "x")).alias("v"), F.max("n").alias("n")).select("v.at", "v.x", "n")
    effects = _smallest_fit(_summed_products(per_cell, size + 1), _summed_products(per_title, size + 1), np.array([r.n for r in coded], float))

    rest = F.sum(F.col("y") - F.col("n") * explained(effects)) / F.sum("n")
    return PayModel(cells, coded, effects, cells.groupBy("job_title").agg(F.sum("n").alias("n"), rest.alias("effect")))


def explained(effects: np.ndarray) -> Column:
    """The summed effects of a cell's coded answers ``at``."""
    return F.aggregate("at", F.lit(0.0), lambda total, i: total + F.lit(effects.tolist())[i])


def factor_effects(df: DataFrame, least_title_rows: int = 5) -> DataFrame:
    """(factor, value, n, pay_multiple): what each answer does to pay, all others equal.

    See :func:`pay_model`. An empty table gives no rows.
    """
    spark, schema = df.sparkSession, "factor string, value string, n bigint, pay_multiple double"
    model = pay_model(df, least_title_rows)
    if model is None:
        return spark.createDataFrame([], schema)
    found = [(r.factor, r.value, r.n, float(np.exp(e))) for r, e in zip(model.coded, model.effects, strict=True)]
    return spark.createDataFrame(found, schema).union(model.titles.select(F.lit("job_title"), "job_title", "n", F.exp("effect")))


def _numbered(coded: list):
    """Replace the coded answers of a cell by their places in ``coded``."""
    places = {c: [i for i, r in enumerate(coded) if r.factor == c] for c in CODED_FACTORS}
    known = {c: [coded[i].value for i in at] for c, at in places.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = [np.array(places[c])[pc.index_in(batch[c], pa.array(known[c], pa.string())).to_numpy(zero_copy_only=False)] for c in CODED_FACTORS]
            flat = pa.array(np.stack(at, 1).ravel(), pa.int32())
            ends = pa.array(np.arange(batch.num_rows + 1) * len(CODED_FACTORS), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["job_title"], pa.ListArray.from_arrays(ends, flat), batch["n"], batch["y"]], ["job_title", "at", "n", "y"]
            )

    return run


def _summed_products(vectors: DataFrame, size: int) -> np.ndarray:
    """The sum of x x' / n over sparse vectors (at, x, n). Every task sends its own sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for whole in batches:
            for start in range(0, whole.num_rows, 4096):
                batch = whole.slice(start, 4096)
                vectors = np.zeros((batch.num_rows, size))
                vectors[pc.list_parent_indices(batch["at"]), pc.list_flatten(batch["at"])] = pc.list_flatten(batch["x"])
                total += vectors.T @ (vectors / batch["n"].to_numpy()[:, None])
        row, column = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(row, pa.int32()), pa.array(column, pa.int32()), pa.array(total[row, column])], ["i", "j", "x"])

    out = np.zeros((size, size))
    for r in vectors.mapInArrow(run, "i int, j int, x double").groupBy("i", "j").agg(F.sum("x").alias("x")).collect():
        out[r.i, r.j] = r.x
    return out


def _smallest_fit(cells: np.ndarray, titles: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Effects of the coded values, from the summed products per cell and per title.

    The best fits differ by combinations of effects that cancel out in every row; among
    them the squared effects of all factors, titles included, are made smallest.
    """
    within = cells - titles
    scale = 1 / np.sqrt(rows)
    strength, directions = np.linalg.eigh(within[:-1, :-1] * np.outer(scale, scale))
    certain = strength > 1e-9
    directions = directions * scale[:, None]
    fit = directions[:, certain] @ ((directions[:, certain].T @ within[:-1, -1]) / strength[certain])
    free = directions[:, ~certain]
    squares = np.diag(rows) + titles[:-1, :-1]
    return fit + free @ np.linalg.lstsq(free.T @ squares @ free, free.T @ (titles[:-1, -1] - squares @ fit), rcond=None)[0]
