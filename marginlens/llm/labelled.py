"""Bounded samples of labelled rows, on which classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SCALE = 1_000_000


def bounded_sample(df: DataFrame, id_column: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows of ``df`` at most, chosen by a hash of their id; all of them if there are fewer.

    The choice depends on nothing but the ids and their number, so reruns agree.
    """
    share = max_rows / max(df.count(), 1)
    return df if share >= 1 else df.where(F.pmod(F.xxhash64(F.lit("sample"), id_column), F.lit(_SCALE)) < int(share * _SCALE))
