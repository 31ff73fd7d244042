"""The end-to-end job: archives to landed files, table, analyses and report.

Stages run in order and a failed stage stops the later ones: no table is replaced when
no archive yields a valid row, and no report is written when the load fails. Every stage
writes to fresh locations and the table switch is a single catalog update, so re-running
the whole job after a stop is safe.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.plans import report, salaries
from paylens.sources import archives, ingest, tables


@dataclass(frozen=True)
class JobResult:
    landing: DataFrame
    load: ingest.TableLoad
    report_path: str
    distribution: DataFrame


def archives_to_report(
    archive_rows: DataFrame,
    landing: str,
    table_name: str,
    table_root: str,
    report_path: str,
    *,
    overwrite: bool = True,
) -> JobResult:
    """Extract and land, load the table, write the report, return the band distribution."""
    spark = archive_rows.sparkSession
    landed = archives.extract_and_land(archive_rows, landing, overwrite=overwrite)
    if landed.where(F.col("ok")).limit(1).count() == 0:
        raise RuntimeError("no archive could be extracted; nothing was loaded")
    load = ingest.load_survey_table(landed, table_name, table_root, require_rows=True)
    rows = tables.read_table(spark, table_name)
    report.publish_report(rows, report_path)
    return JobResult(landed, load, report_path, salaries.level_band_distribution(rows))


def urls_to_report(
    spark,
    urls: list[str],
    work: str,
    table_name: str,
    *,
    overwrite: bool = True,
    **fetch_options,
) -> JobResult:
    """Fetch archives from URLs on executors, then run :func:`archives_to_report`.

    ``work`` holds the fetched archives, the landing folder, the table's data and ``report.md``.
    """
    url_rows = spark.createDataFrame([(u,) for u in urls], "source_url string")
    base = work.rstrip("/")
    fetched = archives.fetch_archives(url_rows, f"{base}/fetched", **fetch_options)
    return archives_to_report(
        fetched, f"{base}/landing", table_name, f"{base}/tables/{table_name}", f"{base}/report.md", overwrite=overwrite
    )
