"""Partitioned JDBC reads cover the whole split range; no database is needed here."""

from marginlens.sources.jdbc import jdbc_read_options


def test_ranges_cover_the_full_split_range():
    opts = jdbc_read_options("Sales.SalesOrderDetail", "SalesOrderDetailID", (5, 104), 8)
    assert opts["partitionColumn"] == "SalesOrderDetailID"
    assert int(opts["lowerBound"]) <= 5 and int(opts["upperBound"]) > 104
    assert opts["numPartitions"] == "8"


def test_tiny_or_empty_tables_read_in_one_range():
    assert "partitionColumn" not in jdbc_read_options("t", "id", None, 8)
    assert jdbc_read_options("t", "id", (7, 7), 8)["numPartitions"] == "1"
