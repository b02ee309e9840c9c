"""Placement of rows on shards through a permutation-filled lookup table.

Every shard prefers the slots of a prime-sized table in its own order, a
permutation given by an offset and a step. The shards take turns, each claiming
its most preferred slot that is still free, until the table is full. All shards
then own nearly the same number of slots, and adding or removing one moves few
rows besides its own. Rows find their shard by one lookup in the table, which is
broadcast; its size is fixed by its number of slots.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.llm.storage import unused_name

SHARDS = [f"shard-{i:03d}" for i in range(64)]
TABLE_SLOTS = 65_537


def lookup_table(shards: list[str], slots: int = TABLE_SLOTS) -> list[int]:
    """Position in ``shards`` of the owner of each slot; ``slots`` is a prime well above the number of shards."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct names, at least one and at most as many as slots")
    if slots < 2 or any(slots % i == 0 for i in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    following = [int.from_bytes(d[:8], "big") % slots for d in digests]
    steps = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    # Turns follow the names, so the order of the list does not matter.
    turns = sorted(range(len(shards)), key=shards.__getitem__)
    owners, free = [-1] * slots, slots
    while free:
        for shard in turns[:free]:
            while owners[following[shard]] >= 0:
                following[shard] = (following[shard] + steps[shard]) % slots
            owners[following[shard]] = shard
            free -= 1
    return owners


def _slots_frame(spark: SparkSession, shards: list[str], slots: int) -> DataFrame:
    owners = ",".join(map(str, lookup_table(shards, slots)))
    names = F.split(F.lit("\n".join(shards)), "\n")
    table = spark.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner"))
    return table.select("slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard"))


def assign_shards(df: DataFrame, key_columns: list[str], shards: list[str] | None = None, slots: int = TABLE_SLOTS,
                  shard_column: str = "shard", spread: int = 1) -> DataFrame:
    """``df`` with the name of each row's shard in ``shard_column``, which replaces a column of that name.

    Rows with equal keys share a shard. Where single keys hold a large part of all
    rows, ``spread`` deals each key's rows over up to that many shards by their whole
    content. Rows whose key columns are all NULL have no key and are placed by their
    content alone. A row's shard depends on nothing but the row, the shards and these
    parameters, so it stays the same however many rows there are; rows that are equal
    in every column always stay together.
    """
    df = df.drop(shard_column)
    slot = unused_name(df, "slot")
    keys = [F.col(f"`{c}`") for c in key_columns]
    content = F.xxhash64(F.lit("spread"), *[F.col(f"`{name}`") for name, kind in df.dtypes if not kind.startswith(("map", "variant"))])
    part = [F.pmod(content, F.lit(spread))] if spread > 1 else []
    keyed = reduce(Column.__or__, [key.isNotNull() for key in keys])
    number = F.when(keyed, F.xxhash64(*keys, *part)).otherwise(content)
    table = _slots_frame(df.sparkSession, shards or SHARDS, slots).select(F.col("slot").alias(slot), F.col("shard").alias(shard_column))
    placed = df.withColumn(slot, F.pmod(number, F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(table), slot).select(*[F.col(f"`{c}`") for c in df.columns], shard_column)


def write_shards(sharded: DataFrame, path: str, shard_column: str = "shard", files_per_shard: int = 8) -> None:
    """Store sharded rows with one folder per shard, each written by several tasks."""
    columns = [F.col(f"`{name}`") for name, kind in sharded.dtypes if not kind.startswith(("map", "variant"))]
    part = F.pmod(F.xxhash64(*columns), F.lit(files_per_shard))
    sharded.repartition(F.col(shard_column), part).write.partitionBy(shard_column).parquet(path)
