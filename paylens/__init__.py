"""paylens: salary-survey analytics on Spark.

The package turns zipped CSV deliveries of pay reports into a catalog table and runs
descriptive analyses over it as DataFrame jobs:

- ``paylens.functions``  column expressions (salary bands, rounding, UTC calendar parts,
  title normal forms)
- ``paylens.operators``  reusable ``DataFrame -> DataFrame`` building blocks (frequencies,
  group statistics, exact and approximate quantiles, band distributions, version
  reduction, outlier and clustering passes)
- ``paylens.sources``    archive fetch and extraction, validated CSV parsing, table loads
- ``paylens.plans``      the analyses, the Markdown report and the end-to-end job
- ``paylens.streaming``  Structured Streaming ingest and running aggregates
- ``paylens.jobs``       runnable jobs of ``(spark, tables_dir)`` over Parquet tables
"""

__version__ = "0.1.0"
