"""Results that several branches of a plan share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from marginlens.session import checkpoint_dir


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet below the shared checkpoint folder and read back.

    What is built on the result reads only the columns it needs and never repeats
    the steps that led to ``df``.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/saved-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
