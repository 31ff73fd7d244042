"""Archive deliveries to a catalog table: land, parse, validate, load.

``load_survey_table`` is the load step: it scans the landed CSV members, splits valid
rows from quarantined ones, appends a row id, writes the valid rows as the new content
of the table and the quarantined rows beside it, and reports counts observed during the
writes (no extra pass over the files).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from paylens.schema import SURVEY_COLUMNS
from paylens.sources import survey_csv, tables


@dataclass(frozen=True)
class TableLoad:
    table_name: str
    created: bool
    rows_loaded: int
    rows_quarantined: int
    location: str
    quarantine_location: str


def validated_rows(archive_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse every archive's chosen member: (valid typed rows, quarantined rows)."""
    return survey_csv.split(survey_csv.parse_archives(archive_rows))


def load_survey_table(
    landed: DataFrame,
    table_name: str,
    table_root: str,
    *,
    require_rows: bool = False,
    fmt: str = "parquet",
) -> TableLoad:
    """Load the survey CSVs of one landing into ``table_name``, creating or replacing it.

    ``landed`` is what :func:`archives.extract_and_land` returned; files that earlier runs
    left in the same folder are not loaded.

    The table holds the valid rows with the eleven typed columns plus a unique ``id``;
    quarantined rows (archive_id, line_no, raw_line, error) are written to
    ``{table_root}/quarantine/...``. With ``require_rows`` the load fails before touching
    the table when no valid row exists.
    """
    parsed = survey_csv.parse_landed(landed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid, bad = survey_csv.split(parsed)
        if require_rows and valid.limit(1).count() == 0:
            raise RuntimeError("no archive yielded a valid survey row; the table is left unchanged")
        rows = tables.with_row_id(valid.select(*SURVEY_COLUMNS))
        load = tables.replace_table(rows, table_name, f"{table_root.rstrip('/')}/data", fmt=fmt)
        obs = Observation("quarantine")
        quarantine_location = f"{table_root.rstrip('/')}/quarantine/{load.location.rsplit('/', 1)[-1]}"
        bad.observe(obs, F.count(F.lit(1)).alias("rows")).write.format(fmt).mode("errorifexists").save(
            quarantine_location
        )
        return TableLoad(
            table_name, load.created, load.rows_loaded, int(obs.get.get("rows", 0)), load.location, quarantine_location
        )
    finally:
        parsed.unpersist()
