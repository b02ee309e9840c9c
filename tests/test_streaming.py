"""Streams and merges end exactly where the batch builds are, and restarts change nothing."""

import os
import shutil

from pyspark.sql import functions as F

from marginlens import jobs
from marginlens.streaming import order_lines as S
from marginlens.streaming.merge import merge_line_updates, stored_fact
from marginlens.streaming.order_lines import LinePricer
from tests.conftest import data
from tests.sql_equivalence import assert_matches_sql, bag


def test_stream_monthly_revenue(spark):
    root = data("odd")
    assert_matches_sql(jobs.stream_monthly_revenue(spark, root), S.STREAM_MONTHLY_REVENUE_SQL, root)
    assert_matches_sql(jobs.stream_monthly_revenue(spark, root), S.STREAM_MONTHLY_REVENUE_SQL, root)


def test_stream_line_checks(spark):
    root = data("odd")
    assert_matches_sql(jobs.stream_line_checks(spark, root), S.STREAM_LINE_CHECKS_SQL, root)


def test_lines_wait_for_late_headers(spark, tmp_path):
    from marginlens.streaming.late_headers import match_lines_to_late_headers
    raw = jobs.star_schema(spark, data("odd")).raw
    incoming = tmp_path / "incoming"
    incoming.mkdir()

    def arrive(table, part, number):
        folder = tmp_path / f"{table}{number}"
        getattr(raw, table).where(F.pmod("SalesOrderID", F.lit(3)) == part).coalesce(1).write.parquet(str(folder))
        file, = folder.glob("*.parquet")
        file.rename(incoming / f"{table}_{number}.parquet")

    # Some headers come before their lines, some after, in runs of their own; some orders have none yet.
    for step in ([("order_details", 0), ("order_headers", 1)], [("order_details", 1), ("order_headers", 0)], [("order_details", 2)],
                 [("order_headers", 2)]):
        for table, part in step:
            arrive(table, part, part)
        if len(list(incoming.glob("order_headers*"))):
            found = match_lines_to_late_headers(spark, str(incoming), str(tmp_path / "lines"), str(tmp_path / "progress"))
    headers = raw.order_headers.select("SalesOrderID", "OrderDate", "CustomerID", "TerritoryID", F.lit(True).alias("found")).dropDuplicates(["SalesOrderID"])
    want = raw.order_details.join(headers, "SalesOrderID", "left").select(
        "SalesOrderDetailID", "SalesOrderID", "ModifiedDate", "OrderDate", "CustomerID", "TerritoryID", F.coalesce("found", F.lit(False)))
    assert bag(found.collect()) == bag(want.collect())
    assert found.where("not matched").count() > 0
