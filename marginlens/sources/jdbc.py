"""Relational databases: parallel extraction of operational tables and publishing marts.

Credentials always come from the caller (``properties``); nothing is read
from files inside the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginlens.schemas import raw_schema


def split_bounds(spark: SparkSession, url: str, table: str, split_column: str,
                 properties: dict[str, str]) -> tuple[int, int] | None:
    """Smallest and largest value of the split column, asked of the database itself."""
    query = f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def jdbc_read_options(table: str, split_column: str, bounds: tuple[int, int] | None,
                      num_partitions: int) -> dict[str, str]:
    """Options of a partitioned JDBC read over the split column's full range.

    Spark's ranges are half-open strides between the bounds; the first range
    also takes values below the lower bound and NULL split values, the last
    one values above the upper bound, so every row is read exactly once.
    """
    options = {"dbtable": table}
    if bounds is not None and num_partitions > 1:
        lo, hi = bounds
        options.update({
            "partitionColumn": split_column,
            "lowerBound": str(lo),
            "upperBound": str(hi + 1),
            "numPartitions": str(max(1, min(num_partitions, hi - lo + 1))),
        })
    return options


def jdbc_extract(spark: SparkSession, url: str, table: str, split_column: str,
                 num_partitions: int, properties: dict[str, str],
                 declared: str | None = None) -> DataFrame:
    """Read a whole table in ``num_partitions`` parallel ranges of ``split_column``.

    The table comes back unchanged: same columns, every row once. With
    ``declared`` (a raw table name) the result is cast to its declared
    schema, failing on values that do not fit.
    """
    bounds = split_bounds(spark, url, table, split_column, properties)
    # Timestamps without a time zone stay as stored, whatever the session's zone.
    reader = spark.read.format("jdbc").option("url", url).option("preferTimestampNTZ", "true")
    for key, value in {**properties, **jdbc_read_options(table, split_column, bounds, num_partitions)}.items():
        reader = reader.option(key, value)
    df = reader.load()
    if declared:
        schema = raw_schema(declared)
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def jdbc_publish(marts: dict[str, DataFrame], url: str, properties: dict[str, str],
                 batch_size: int = 10_000) -> DataFrame:
    """Replace database tables of the same names with the marts; returns rows held after the write.

    Decimals keep their precision and scale and timestamps their value. Each
    executor writes its own partitions, in batches.
    """
    spark = next(iter(marts.values())).sparkSession
    counts = []
    for name, df in marts.items():
        (df.write.mode("overwrite").option("batchsize", batch_size)
           .jdbc(url, name, properties=properties))
        held = spark.read.jdbc(url, f"(SELECT COUNT(*) AS n FROM {name}) c", properties=properties).first()["n"]
        counts.append((name, int(held)))
    return spark.createDataFrame(counts, "table_name string, rows bigint")
