"""Reading the raw source tables with their declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from marginlens.schemas import RAW_TABLES, raw_schema


def source_scan(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one raw table from ``root`` with its declared schema.

    Parquet columns are matched by name; a stored type that differs from the
    declared one makes the scan fail rather than silently become NULL.
    Filters and column pruning of later steps reach this scan.
    """
    path = os.path.join(root, f"{table}.parquet")
    declared = raw_schema(table)
    # A column that the files lack would be read as NULL.
    missing = set(declared.names) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(sorted(missing))}")
    return spark.read.schema(declared).parquet(path)


@dataclass
class RawTables:
    """Lazy accessor for the raw tables under one folder.

    Each attribute access returns a fresh lazy scan; nothing is read until an
    action runs, and only the columns a plan uses are read.
    """

    spark: SparkSession
    root: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in RAW_TABLES:
            raise KeyError(f"unknown raw table {name!r}")
        if name not in self._cache:
            self._cache[name] = source_scan(self.spark, self.root, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_TABLES:
            raise AttributeError(name)
        return self.table(name)
