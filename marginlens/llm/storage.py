"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginlens.operators.joins import broadcast_if_small
from marginlens.session import ensure_checkpoint_dir, output_dir

BROADCAST_FILES = 500_000


class Scratch:
    """Intermediate results of one run, each written as Parquet and read back.

    Writing cuts the lineage, so a lost executor costs a reread instead of the
    steps before it. The folder lies below ``spark.checkpoint.dir``, which every
    executor shares; only where the session names none is a folder next to the
    library's other outputs used.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        base = ensure_checkpoint_dir(spark, f"{output_dir(spark)}/checkpoints")
        self.root = f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"
        self._names: set[str] = set()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` under a name not used before in this run; return it as read back."""
        df.write.parquet(f"{self.root}/{name}")
        self._names.add(name)
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def drop(self, name: str) -> None:
        """Delete a table that this object stored and nothing reads any more."""
        self._names.discard(name)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def drop_all_but(self, *names: str) -> None:
        """Delete every table stored so far except those named."""
        for name in self._names.difference(names):
            self.drop(name)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores in front as it takes to differ from every column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_row_key(docs: DataFrame, scratch: Scratch) -> tuple[DataFrame, str]:
    """``docs`` with a number that is unique for each row and the same at every read, and that column's name.

    The number is made of a row's file and its place there, so nothing is copied. Rows
    that do not come straight from files are stored first.
    """
    key, file, number = (unused_name(docs, name) for name in ("row_key", "row_file", "file_number"))
    try:
        files = docs.select(F.col("_metadata.file_path").alias(file)).distinct()
    except AnalysisException:
        docs = scratch.store(docs, "rows")
        files = docs.select(F.col("_metadata.file_path").alias(file)).distinct()
    files = scratch.store(files.withColumn(number, F.row_number().over(Window.orderBy(file)) - 1), "files")
    files, _ = broadcast_if_small(files, BROADCAST_FILES)
    placed = docs.select("*", F.col("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(key)).join(files, file)
    placed = placed.withColumn(key, F.shiftleft(F.col(number).cast("long"), 33) + F.col(key))
    return placed.select(*[F.col(f"`{c}`") for c in (*docs.columns, key)]), key
