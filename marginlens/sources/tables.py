"""Parquet tables in fixed folders: replaced one by one, or several together."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class TableFolder:
    """Tables below ``root``, one folder each, that any Parquet reader can use as they are."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def replace(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Store ``df`` in place of everything the table held, partitions it no longer has included.

        ``df`` must not read the table itself. A write that was stopped leaves the table
        incomplete until the next one; ``read`` refuses it meanwhile.
        """
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_by).parquet(self.path(name))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """The stored rows; fails where no write of the table has been completed."""
        done = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path(name)}/_SUCCESS")
        if not done.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(done):
            raise FileNotFoundError(f"no complete table in {self.path(name)}")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))


class TableSet:
    """Tables below ``root`` that are replaced together, while readers go on.

    Two folders take turns. A write fills the one that readers do not use; the list of
    its contents, written last, makes it current. So readers find all of the old tables or
    all of the new ones, and a write that was stopped leaves the old ones in place. Rows
    that are being read stay until the write after the next. One writer at a time.
    """

    CONTENTS = "contents"
    CONTENTS_SCHEMA = "table_name string, rows bigint, turn bigint"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folders = [TableFolder(spark, f"{root.rstrip('/')}/{name}") for name in ("a", "b")]

    def _turn(self, folder: TableFolder) -> int:
        """The number of the write that filled ``folder``; 0 if it is not complete."""
        try:
            return folder.read(self.CONTENTS).agg(F.max("turn")).first()[0] or 0
        except FileNotFoundError:
            return 0

    def _current(self) -> tuple[int, TableFolder]:
        return max(((self._turn(folder), folder) for folder in self.folders), key=lambda found: found[0])

    def exists(self) -> bool:
        """Whether a write has been completed."""
        return self._current()[0] > 0

    def spare_folder(self) -> TableFolder:
        """The folder that the next write fills, from now on without readers."""
        current = self._current()[1]
        spare, = (folder for folder in self.folders if folder is not current)
        spare.replace(self.CONTENTS, self.spark.createDataFrame([], self.CONTENTS_SCHEMA))
        return spare

    def replace(self, tables: Mapping[str, DataFrame], parallelism: int = 1) -> DataFrame:
        """Store ``tables`` in place of the current ones, which they may read.

        ``parallelism`` tables are written at a time. Returns ``(table_name, rows)``,
        counted from the stored tables.
        """
        turn = self._current()[0] + 1
        spare = self.spare_folder()
        with ThreadPoolExecutor(parallelism) as pool:
            list(pool.map(spare.replace, tables.keys(), tables.values()))
        counts = [spare.read(name).agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "rows", F.lit(turn).cast("long").alias("turn"))
                  for name in tables]
        spare.replace(self.CONTENTS, reduce(DataFrame.unionByName, counts).coalesce(1))
        return spare.read(self.CONTENTS).select("table_name", "rows")

    def read(self, name: str) -> DataFrame:
        """The rows of one current table."""
        turn, folder = self._current()
        if not turn:
            raise FileNotFoundError(f"no complete tables in {folder.root}")
        return folder.read(name)
