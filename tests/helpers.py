import math

import duckdb


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e9 else float("%.9g" % v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=sort_key)


def duckdb_rows(tables_dir, sql, tables=("pay_reports", "level_codes")):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con.sql(sql).fetchall()


def duckdb_on_rows(spark_df, sql, name="pay_reports"):
    """Run ``sql`` in DuckDB over the rows of a small Spark DataFrame."""
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    arrow = spark_df.toArrow()
    con.register(name, arrow)
    return con.sql(sql).fetchall()
