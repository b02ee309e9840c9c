"""The physical plans have the shape the design relies on."""

import pytest

from marginlens import jobs
from marginlens.plans import analytics, checked_fact
from marginlens.sources.raw import RawTables
from tests.conftest import data
from tests.sql_equivalence import plan_text


def test_fact_has_no_nested_loop_join_and_no_python(spark):
    plan = plan_text(jobs.build_fact_sales(spark, data("sf0.01")))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_fact_reads_only_needed_columns(spark):
    plan = plan_text(jobs.build_fact_sales(spark, data("sf0.01")))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scans and all("rowguid" not in s and "_extracted_at" not in s for s in scans)
    header_scan = [s for s in scans if "OrderDate" in s][0]
    assert "ShipDate" not in header_scan and "SubTotal" not in header_scan


def test_order_lines_do_not_shuffle_when_headers_are_small(spark):
    exchanges = [line for line in plan_text(jobs.build_fact_sales(spark, data("sf0.01"))).splitlines()
                 if "hashpartitioning(" in line]
    assert not [e for e in exchanges if "sales_order_id" in e]


def test_year_slice_filter_reaches_the_header_scan(spark):
    plan = plan_text(jobs.slice_sales(spark, data("sf0.01")))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line and "OrderDate" in line]
    assert pushed


@pytest.mark.parametrize("job", [jobs.monthly_revenue_yoy, jobs.quadrant_members, jobs.yearly_quadrants, jobs.margin_bridge_by_year,
                                 jobs.check_pct_range, jobs.price_realisation, jobs.publish_checked_fact])
def test_order_lines_are_read_once(spark, job, monkeypatch):
    """Counts the scans of order lines in the plan that is run or, where a job stores its lines first, that it stores."""
    stored = []
    for module in (analytics, checked_fact):
        monkeypatch.setattr(module, "saved", lambda df: stored.append(df) or df)
    result = job(spark, data("sf0.001"))
    plan = plan_text(stored[0] if stored else result)
    assert len([line for line in plan.splitlines() if "Location" in line and "order_details" in line]) == 1
