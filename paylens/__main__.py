"""Command line: run one job over a folder of Parquet tables.

    python -m paylens list
    python -m paylens run level_band_distribution --tables /data/survey [--out /data/out] [--show 50]
    python -m paylens pipeline --url https://host/export.zip --work /data/work [--table name]

``run`` builds a session (``--master`` optional; on a cluster the launcher provides it),
runs the job and either writes the result as Parquet to ``--out`` or prints rows.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from paylens import jobs

_HELPERS = {"reports", "level_codes", "archives_table", "robust_start_centres"}


def available() -> dict:
    """Job name -> function of (spark, tables_dir)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_") or name in _HELPERS:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="paylens")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding pay_reports.parquet and the other tables")
    run.add_argument("--out", help="write the result as Parquet here (replacing it)")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--master", help="Spark master, e.g. local[8]")
    pipe = sub.add_parser("pipeline", help="fetch archives, load the table, write the report")
    pipe.add_argument("--url", action="append", required=True, help="archive URL (repeatable)")
    pipe.add_argument("--work", required=True, help="folder for landed files, table data and report.md")
    pipe.add_argument("--table", default="salary_survey", help="catalog table name")
    pipe.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    if args.cmd == "pipeline":
        from paylens.plans.end_to_end import urls_to_report
        from paylens.session import get_session

        spark = get_session(args.master, "paylens-pipeline")
        result = urls_to_report(spark, args.url, args.work, args.table)
        result.landing.show(truncate=False)
        result.distribution.show(50, truncate=False)
        print(f"report: {result.report_path}")
        return 0
    table = available()
    if args.cmd == "list":
        for name, fn in sorted(table.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see 'python -m paylens list'")
    from paylens.session import get_session

    spark = get_session(args.master, f"paylens-{args.job}")
    result = table[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
