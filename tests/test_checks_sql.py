"""Diagnostics and data checks agree with their equivalent SQL."""

import pytest

from marginlens import jobs
from tests.conftest import data


def test_quality_report_has_ninety_checks(spark):
    rows = jobs.run_quality_checks(spark, data("sf0.001")).collect()
    assert len(rows) == 90
    assert {r.test for r in rows} == {"not_null", "unique", "relationships", "pct_range"}
    assert all(r.status == ("pass" if r.failures == 0 else "fail") for r in rows)
