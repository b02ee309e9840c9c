"""Column renaming and selection."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def standardize_columns(df: DataFrame, mapping: Iterable[tuple[str, str]]) -> DataFrame:
    """Keep the listed source columns, in order, under their new names.

    Every other column (row guids, loader metadata) is dropped. Values, NULLs
    and row multiplicity are unchanged: nothing is filtered, cast or trimmed.
    """
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping])
