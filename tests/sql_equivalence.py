"""Comparing a Spark result with equivalent SQL run by DuckDB over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import glob
import math
import os
import re
import tempfile

import duckdb

from marginlens import jobs
from marginlens.schemas import RAW_TABLES

STAR_TABLES = {"fact_sales": jobs.build_fact_sales, "dim_product": jobs.build_dim_product, "dim_store": jobs.build_dim_store,
               "int_product": jobs.build_int_product, "int_sales_order_with_cost": jobs.build_int_sales_order_with_cost}
_stored: dict[tuple[str, str], str] = {}


def star_table(spark, root: str, name: str) -> str:
    """The files of a table of the star schema, built once for each folder of raw tables."""
    if (root, name) not in _stored:
        path = f"{tempfile.mkdtemp(prefix='star-')}/{name}"
        STAR_TABLES[name](spark, root).write.parquet(path)
        _stored[root, name] = f"{path}/*.parquet"
    return _stored[root, name]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def duck_rows(sql: str, root: str, spark) -> list[tuple]:
    con = duckdb.connect()
    for name in set(STAR_TABLES) & set(re.findall(r"\w+", sql)):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{star_table(spark, root, name)}'")
    tables = set(RAW_TABLES) | {os.path.basename(p)[:-len(".parquet")]
                                for p in glob.glob(os.path.join(root, "*.parquet"))}
    for table in sorted(tables):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM '{root}/{table}.parquet'")
    return [tuple(_norm(x) for x in row) for row in con.sql(sql).fetchall()]


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(x) for x in row) for row in rows)


def assert_matches_sql(df, sql: str, root: str):
    """The DataFrame holds the same bag of rows as the SQL (doubles to 9 places).

    The SQL reads the raw tables in ``root`` and the star schema built from them.
    """
    got = bag(df.collect())
    want = collections.Counter(duck_rows(sql, root, df.sparkSession))
    missing = list((want - got).items())[:5]
    extra = list((got - want).items())[:5]
    assert got == want, f"rows {sum(got.values())} vs {sum(want.values())}; missing {missing}; extra {extra}"


def plan_text(df, mode: str = "formatted") -> str:
    """The text ``df.explain(mode)`` prints."""
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()
