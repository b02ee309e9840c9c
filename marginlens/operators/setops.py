"""Set operators: default dimension members and stacked violation sets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def append_default_member(dim: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """``dim`` plus one literal row (UNION ALL), cast to the dimension's types.

    Columns missing from ``values`` are NULL in the extra row.
    """
    row = dim.sparkSession.range(1).select(*[
        F.lit(values.get(field.name)).cast(field.dataType).alias(field.name)
        for field in dim.schema.fields
    ])
    return dim.unionByName(row)


def stack_violations(sets: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL of violation sets with the same columns; duplicates kept."""
    return reduce(lambda a, b: a.unionByName(b), sets)
