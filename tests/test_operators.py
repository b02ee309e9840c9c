"""Generic operators on small rows built here, odd rows included."""

from pyspark.sql import functions as F

from marginlens.functions.measures import default_member_key, gross_margin_pct, valid_at
from marginlens.operators.projection import standardize_columns
from marginlens.operators.quality import check_not_null, check_range, check_relationship, check_unique
from marginlens.operators.setops import append_default_member, stack_violations


def test_checks_return_offending_rows(spark):
    child = spark.createDataFrame([(1, 10), (2, None), (3, 11), (3, 12), (None, 99)], "id long, parent long")
    parent = spark.createDataFrame([(10,), (11,), (None,)], "key long")
    assert [r.id for r in check_not_null(child, "parent").collect()] == [2]
    assert [(r.id, r.occurrences) for r in check_unique(child, "id").collect()] == [(3, 2)]
    assert sorted(r.parent for r in check_relationship(child, "parent", parent, "key").collect()) == [12, 99]


def test_range_checks_stack_with_duplicates(spark):
    df = spark.createDataFrame([(1.5, -0.1), (0.2, 0.5), (None, None), (2.0, 1.2)], "m double, d double")
    stacked = stack_violations([check_range(df, "m", high=1), check_range(df, "d", low=0, high=1)])
    assert sorted((r.column_name, r.value) for r in stacked.collect()) == \
        [("d", -0.1), ("d", 1.2), ("m", 1.5), ("m", 2.0)]


def test_renames_keep_rows_and_drop_other_columns(spark):
    raw = spark.createDataFrame([(1, "a", "x"), (1, "a", "x")], "`Group` long, Name string, rowguid string")
    out = standardize_columns(raw, [("Name", "name"), ("Group", "group_id")])
    assert out.columns == ["name", "group_id"] and out.count() == 2


def test_default_member_row_takes_the_dimension_types(spark):
    dim = spark.createDataFrame([(5, "Alpha")], "store_id long, store_name string")
    out = append_default_member(dim, {"store_id": -1, "store_name": "Online"})
    assert out.schema == dim.schema
    assert sorted(r.store_id for r in out.collect()) == [-1, 5]


def test_measure_expressions(spark):
    import datetime as dt
    df = spark.createDataFrame([(None, 0.0, dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 1), None),
                                (7, 2.0, dt.datetime(2020, 1, 2), dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 1))],
                               "store long, rev double, ts timestamp_ntz, s timestamp_ntz, e timestamp_ntz")
    rows = df.select(default_member_key("store").alias("k"), gross_margin_pct(F.lit(1.0), "rev").alias("m"),
                     valid_at("ts", "s", "e").alias("v")).collect()
    assert [(r.k, r.m, r.v) for r in rows] == [(-1, None, True), (7, 0.5, False)]
