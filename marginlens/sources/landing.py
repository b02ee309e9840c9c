"""Full-refresh landing of the raw source tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.schemas import RAW_TABLES, raw_schema
from marginlens.sources.raw import source_scan
from marginlens.sources.tables import TableFolder


def land_raw_tables(spark: SparkSession, source_root: str, landing: TableFolder,
                    tables: list[str] | None = None) -> DataFrame:
    """Copy each raw table into the landing folder, replacing the previous copy whole.

    Each table is read with its declared schema, so a value of another type
    fails the job instead of becoming NULL, and is written unchanged (no row
    dropped, added or deduplicated) to ``<Namespace>/<table>``. Returns
    ``(table_name, rows)``, counted from the landed copies.
    """
    counts = []
    for table in tables or list(RAW_TABLES):
        landing.replace(_landed(table), source_scan(spark, source_root, table))
        counts.append(read_landed(landing, table).agg(F.count("*").alias("rows")).select(F.lit(table).alias("table_name"), "rows"))
    return reduce(DataFrame.unionByName, counts)


def _landed(table: str) -> str:
    return f"{RAW_TABLES[table][0]}/{table}"


def read_landed(landing: TableFolder, table: str) -> DataFrame:
    """The landed copy of a raw table."""
    return landing.read(_landed(table), raw_schema(table))
