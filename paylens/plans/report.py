"""The Markdown report of the six analyses.

Each analysis result is small (a summary, top-k lists, per-level rows). The report is
still built as a Spark job: cells are formatted with built-in functions, sections are
numbered and unioned into ``(section, line_no, line)`` rows, and one ordered text write
produces the document, which then replaces the report file in one move.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.plans import salaries, sql
from paylens.sources import files

TITLE = "# Salary Survey Analysis"
SUBTITLE = "## Statistical Analysis"
BAND_METHOD_NOTE = (
    "Method: each salary falls into one of four bands (Entry, Mid, Senior, Executive Level); "
    "rows are grouped by experience level and band; each group gets its row count, mean and "
    "sample deviation of salary, and its share of the level's rows."
)

Analysis = Callable[[DataFrame], DataFrame]

# The six analyses of the report, in order, with their captions.
REPORT_ANALYSES: tuple[tuple[str, Analysis, str | None], ...] = (
    ("Salary statistics", salaries.salary_summary_strings, None),
    ("Top 20 job titles", salaries.top_job_titles, None),
    ("Experience level distribution", salaries.experience_level_counts, None),
    ("Salary statistics by experience level", salaries.level_salary_stats, None),
    ("High-paying job titles (SQL)", sql.high_paying_titles_sql, None),
    ("Salary bands by experience level", salaries.level_band_distribution, BAND_METHOD_NOTE),
)


def _cell(c) -> F.Column:
    text = F.coalesce(c.cast("string"), F.lit("NULL"))
    return F.regexp_replace(F.regexp_replace(text, r"\|", r"\\|"), r"[\r\n]+", " ")


def table_lines(result: DataFrame, section: int, caption: str, note: str | None = None) -> DataFrame:
    """A captioned Markdown table of ``result`` as (section, line_no, line) rows.

    ``result`` must already be in display order; row order is kept through a
    monotonically increasing id taken right after that order.
    """
    spark = result.sparkSession
    head = [f"### {caption}", ""]
    if note:
        head += [note, ""]
    head += ["| " + " | ".join(result.columns) + " |", "|" + "|".join(" --- " for _ in result.columns) + "|"]
    header = spark.createDataFrame([(section, i, line) for i, line in enumerate(head)], "section int, line_no long, line string")
    body = result.select(
        F.lit(section).alias("section"),
        F.monotonically_increasing_id().alias("_ord"),
        F.concat(F.lit("| "), F.concat_ws(" | ", *[_cell(F.col(f"`{c}`")) for c in result.columns]), F.lit(" |")).alias(
            "line"
        ),
    )
    body = body.select("section", (F.lit(len(head)) + F.dense_rank().over(_ord_window())).cast("long").alias("line_no"), "line")
    tail = spark.createDataFrame([(section, 10**12, "")], "section int, line_no long, line string")
    return header.unionByName(body).unionByName(tail)


def _ord_window():
    from pyspark.sql import Window

    return Window.partitionBy("section").orderBy("_ord")


def report_lines(df: DataFrame, analyses: Sequence[tuple[str, Analysis, str | None]] = REPORT_ANALYSES) -> DataFrame:
    """All report lines for the survey rows ``df``: title, then one table per analysis."""
    spark = df.sparkSession
    lines = spark.createDataFrame([(0, 0, TITLE), (0, 1, ""), (0, 2, SUBTITLE), (0, 3, "")], "section int, line_no long, line string")
    for i, (caption, analysis, note) in enumerate(analyses, start=1):
        lines = lines.unionByName(table_lines(analysis(df), i, caption, note))
    return lines


def write_report(lines: DataFrame, path: str) -> str:
    """Write the lines in order as one text file at ``path``, replacing any file there.

    The lines are written by one task into a fresh sibling folder, and the single part
    file is then moved onto ``path``; the folder, made by this call, is removed.
    """
    parts = f"{path}.parts-{uuid.uuid4().hex}"
    lines.orderBy("section", "line_no").select("line").coalesce(1).write.mode("errorifexists").text(parts)
    fs, base = files.filesystem(parts)
    _, target = files.filesystem(path)
    part_files = [
        info.path
        for info in fs.get_file_info(pafs.FileSelector(base))
        if info.type == pafs.FileType.File and info.base_name.startswith("part-")
    ]
    if len(part_files) != 1:
        raise RuntimeError(f"expected one report part file, found {len(part_files)}")
    fs.move(part_files[0], target)
    fs.delete_dir(base)
    return path


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """A written report as (line_no, line) rows, 1-based, in file order."""
    whole = spark.read.text(path, wholetext=True)
    body = F.regexp_replace(F.col("value"), "\n$", "")
    return whole.select(F.posexplode(F.split(body, "\n")).alias("pos", "line")).select(
        (F.col("pos") + 1).cast("long").alias("line_no"), "line"
    )


def publish_report(df: DataFrame, path: str) -> str:
    """Run the six analyses over ``df`` and replace the Markdown document at ``path``."""
    return write_report(report_lines(df), path)
