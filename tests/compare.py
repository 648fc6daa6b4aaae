"""Helpers to compare a Spark result with the rows an independent DuckDB query expects."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb

TABLES = (
    "genotypes",
    "vcf_lines",
    "panel_lines",
    "scoring_requests",
    "saved_centroids",
    "saved_variant_lists",
    "regions_of_interest",
)

SQL_DIR = os.path.join(os.path.dirname(__file__), "..", "popstrat", "plans", "sql")


def expected_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        return f.read()


def expected_names() -> list[str]:
    return sorted(n[:-4] for n in os.listdir(SQL_DIR) if n.endswith(".sql"))


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(tuple(v), digits)
    return v


def normalized(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(spark_df, data_dir: str, sql: str, digits: int = 6) -> None:
    cols, ref = duckdb_rows(data_dir, sql)
    got = spark_df.select(*cols).collect()
    a, b = normalized(got, digits), normalized(ref, digits)
    if a != b:
        missing = list((b - a).elements())[:5]
        extra = list((a - b).elements())[:5]
        raise AssertionError(
            f"{sum(a.values())} rows from Spark, {sum(b.values())} from the SQL; "
            f"only in the SQL result: {missing}; only in Spark: {extra}"
        )


def formatted_plan(df) -> str:
    """The formatted physical plan of ``df`` as text."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()
