"""The command line runs jobs by name."""

from marginlens.__main__ import job_names, main
from tests.conftest import data


def test_every_job_is_listed():
    names = job_names()
    assert "product_profitability" in names and "stream_fact_sales" in names and len(names) > 70


def test_runs_a_job_with_a_parameter(spark, tmp_path, capsys):
    out = tmp_path / "members"
    assert main(["quadrant_members", data("sf0.001"), "--param", "quadrant=dog", "--out", str(out)]) == 0
    rows = spark.read.parquet(str(out)).collect()
    assert rows and {r.quadrant for r in rows} == {"dog"}
