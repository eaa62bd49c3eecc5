"""Dense weekly panel built from the request log."""

import pytest
from pyspark.sql import functions as F

from stockwise.operators.panel import dense_panel, weekly_request_units
from stockwise.plans.inputs import Inputs
from stockwise.functions import strip, utc_week_start


@pytest.fixture(scope="module")
def inputs(spark, sf0001):
    return Inputs(spark, sf0001)


def test_every_series_has_every_week(inputs):
    p = inputs.panel
    per_series = p.groupBy("sku_id", "location_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("week_start_date").alias("w"))
    stats = per_series.agg(F.min("n"), F.max("n"), F.min("w"), F.count(F.lit(1))).first()
    weeks = p.select("week_start_date").distinct().count()
    assert stats[0] == stats[1] == stats[2] == weeks == 130
    skus = inputs.raw("equipment_catalog").select(strip("sku_id")).distinct().count()
    locs = inputs.raw("rental_locations").select(strip("location_id")).distinct().count()
    assert stats[3] == skus * locs


def test_panel_keeps_total_demand_of_known_pairs(inputs):
    p = inputs.panel
    skus = inputs.raw("equipment_catalog").select(strip("sku_id").alias("sku_id")).distinct()
    locs = inputs.raw("rental_locations").select(strip("location_id").alias("location_id")).distinct()
    lo, hi = p.agg(F.min("week_start_date"), F.max("week_start_date")).first()
    w = weekly_request_units(inputs.raw("rental_requests")).filter(F.col("week_start_date").between(lo, hi))
    known = w.join(skus, "sku_id", "left_semi").join(locs, "location_id", "left_semi")
    assert p.agg(F.sum("units_requested")).first()[0] == known.agg(F.sum("units_requested")).first()[0]


def test_panel_result_does_not_depend_on_partitioning(spark, inputs):
    a = inputs.panel
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = Inputs(spark, inputs.source_dir).panel
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_request_counted_once(spark):
    import datetime as dt

    t = dt.datetime(2024, 1, 3, 10, tzinfo=dt.timezone.utc)
    rows = [(1, "S1", "L1", t, 2), (1, "S1", "L1", t, 2), (2, " S1", "L1 ", t, None), (3, "S1", None, t, 5)]
    df = spark.createDataFrame(rows, "request_id long, sku_id string, location_id string, requested_at timestamp, quantity long")
    out = weekly_request_units(df).collect()
    assert [(r.sku_id, r.location_id, str(r.week_start_date), r.units_requested) for r in out] == [("S1", "L1", "2024-01-01", 2)]
