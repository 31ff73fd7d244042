"""Catalog tables: scan, existence check, create-or-replace load, read by name.

A load never rewrites files in place. Each load writes its rows to a new folder under
the table's root and only then points the catalog table at that folder, so a reader
sees either the previous complete load or the new one, and a load that stops mid-write
leaves the table as it was. Re-running the load is therefore safe.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paylens.schema import ANALYSIS_COLUMNS


def read_parquet_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan ``{tables_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_exists(spark: SparkSession, name: str) -> bool:
    """Whether the catalog knows a table or view of this name."""
    return spark.catalog.tableExists(name)


def with_row_id(df: DataFrame, name: str = "id") -> DataFrame:
    """Append a unique, non-NULL 64-bit id per row (not consecutive, not ordered).

    The id packs the partition index and the row's position in its partition, so it
    needs no shuffle and no coordination between tasks.
    """
    return df.withColumn(name, F.monotonically_increasing_id())


@dataclass(frozen=True)
class LoadResult:
    table_name: str
    created: bool
    rows_loaded: int
    location: str


def replace_table(
    df: DataFrame,
    name: str,
    root: str,
    *,
    fmt: str = "parquet",
    observe: Observation | None = None,
) -> LoadResult:
    """Create table ``name`` or replace all of its rows with ``df``.

    Rows go to ``{root}/load-<unique>``; the table is then created there or re-pointed
    there. If its columns or format change, its catalog entry is replaced: the data are
    complete by then, and the old entry comes back should that fail. ``observe`` (an :class:`Observation` with a ``rows`` metric) counts the rows
    during the write; without it one is attached here. Returns whether the table was
    created and the number of rows written.
    """
    spark = df.sparkSession
    created = not table_exists(spark, name)
    location = f"{root.rstrip('/')}/load-{uuid.uuid4().hex}"
    obs = observe or Observation(f"load_{uuid.uuid4().hex[:8]}")
    counted = df if observe is not None else df.observe(obs, F.count(F.lit(1)).alias("rows"))
    counted.write.format(fmt).mode("errorifexists").save(location)
    if created:
        spark.catalog.createTable(name, path=location, source=fmt)
    elif _entry(spark, name)[0] == fmt.lower() and spark.table(name).dtypes == spark.read.format(fmt).load(location).dtypes:
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {_quote(name)}")
    else:
        _replace_entry(spark, name, location, fmt)
    rows = int(obs.get.get("rows", 0))
    return LoadResult(name, created, rows, location)


def _entry(spark: SparkSession, name: str) -> tuple[str, str, bool]:
    """(format, location, whether the catalog owns the files) of a catalog table."""
    facts = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect()}
    return facts.get("Provider", "").lower(), facts.get("Location", ""), facts.get("Type") == "MANAGED"


def _replace_entry(spark: SparkSession, name: str, location: str, fmt: str) -> None:
    """Let ``name`` stand for the files at ``location``. The old files stay where they are."""
    old_fmt, old_location, owned = _entry(spark, name)
    if owned:
        raise ValueError(f"{name} has other columns or another format, and dropping its entry would delete its files")
    spark.sql(f"DROP TABLE {_quote(name)}")
    try:
        spark.catalog.createTable(name, path=location, source=fmt)
    except Exception:
        spark.catalog.createTable(name, path=old_location, source=old_fmt)
        raise


def register_parquet(spark: SparkSession, name: str, path: str) -> None:
    """Register an existing Parquet file or folder as an external catalog table."""
    if not table_exists(spark, name):
        spark.catalog.createTable(name, path=path, source="parquet")


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by name, projected to the six analysis columns in order.

    Fails when a column is missing.
    """
    df = spark.table(name)
    missing = [c for c in ANALYSIS_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks analysis columns: {missing}")
    return df.select(*ANALYSIS_COLUMNS)


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def read_csv(spark: SparkSession, paths, schema=None) -> DataFrame:
    """Scan CSV files that share one header order with Spark's CSV reader.

    With ``schema`` (for example ``paylens.schema.SURVEY_SCHEMA``) columns are typed by
    position without an inference pass; without it types are inferred, which costs an
    extra pass. Doubled quotes inside quoted fields are read as one quote. Files whose
    header order differs, or that need a row-level quarantine, go through
    ``paylens.sources.survey_csv`` instead.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", False)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(paths)
