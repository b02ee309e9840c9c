"""Upserting changed order lines into a stored fact, keyed by line id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.operators.joins import broadcast_if_small
from marginlens.operators.saved import saved
from marginlens.plans.diagnostics import latest_line_versions
from marginlens.plans.models import FACT_COLUMNS
from marginlens.schemas import STAGING_COLUMNS
from marginlens.sources.tables import TableSet
from marginlens.streaming.order_lines import LinePricer

FACT = "fact_sales"
LINE, VERSION = "sales_order_detail_id", "modified_date"
BROADCAST_LINES = 2_000_000


def merge_line_updates(pricer: LinePricer, tables: TableSet, batch: DataFrame) -> None:
    """Apply one batch of raw order-line versions to the stored fact.

    Of each line the latest version stays, wherever it comes from; a version without a
    date is older than any other. A batch's version replaces a stored one of the same
    date, so applying a batch again changes nothing. The stored fact is written anew
    without being shuffled, as long as few enough lines to broadcast are in both it and
    the batch; these lines are found by their ids and dates alone.
    """
    used = {column for column, _ in STAGING_COLUMNS["stg_sales_order_detail"]}
    latest = saved(latest_line_versions(batch.select([c for c in batch.columns if c in used])))
    if not tables.exists():
        tables.replace({FACT: pricer.versioned_fact(latest)})
        return
    stored = tables.read(FACT)
    offered, _ = broadcast_if_small(latest.select(F.col("SalesOrderDetailID").alias(LINE), F.col("ModifiedDate").alias("_offered")), BROADCAST_LINES)
    outdated = F.col(VERSION).isNotNull() & (F.col("_offered").isNull() | (F.col("_offered") < F.col(VERSION)))
    met = saved(stored.select(LINE, VERSION).join(offered, LINE).groupBy(LINE).agg(F.bool_or(outdated).alias("outdated")))
    rejected, _ = broadcast_if_small(met.where("outdated").select(F.col(LINE).alias("SalesOrderDetailID")), BROADCAST_LINES)
    replaced, _ = broadcast_if_small(met.where("not outdated").select(LINE), BROADCAST_LINES)
    accepted = latest.join(rejected, "SalesOrderDetailID", "left_anti").select(latest.columns)
    tables.replace({FACT: stored.join(replaced, LINE, "left_anti").select(stored.columns).unionByName(pricer.versioned_fact(accepted))})


def stored_fact(tables: TableSet) -> DataFrame:
    """The merged fact."""
    return tables.read(FACT).select(*FACT_COLUMNS)
