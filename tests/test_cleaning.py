"""Cleaning jobs: stripping, keep-first, checks that refuse before writing."""

import datetime as dt
import os

import pytest

from stockwise.operators.cleaning import clean_demand, clean_equipment, clean_stock
from stockwise.plans import jobs
from stockwise.sources.publish import published
from stockwise.sources.tables import DataCheckError

RAW_DEMAND = "sku_id string, location_id string, week_start_date date, production_type string, production_size string, production_count long, season string, units_requested long, line_no long, loaded_at timestamp"


def test_keep_first_line_after_stripping(spark):
    d = dt.date(2024, 1, 1)
    ts = dt.datetime(2024, 1, 2)
    rows = [
        ("S1", "L1", d, None, None, 0, "Winter", 5, 10, ts),
        (" S1\t", "L1", d, "Television", "Small", 1, "Winter", 7, 3, ts),  # earlier line, padded id
        ("S1", "L1", d, "Television", "Small", 1, "Winter", -1, 20, ts),  # later correction is ignored
        ("S2", "L1", d, " Commercial ", None, 2, "winter ", 1, 1, ts),
        ("S2", "L1", d, " Commercial ", None, 2, "winter ", 1, 1, ts),  # whole repeated line
    ]
    out = {r.sku_id: r for r in clean_demand(spark.createDataFrame(rows, RAW_DEMAND)).collect()}
    assert set(out) == {"S1", "S2"}
    assert out["S1"].units_requested == 7 and out["S1"].production_type == "Television"
    assert out["S2"].production_type == "Commercial" and out["S2"].production_size == "No Active Production"
    assert out["S2"].season == "winter" and out["S2"].is_production_active


def test_cleaning_is_idempotent(spark, sf0001):
    from stockwise.sources.raw import read_raw

    once = clean_equipment(read_raw(spark, sf0001, "equipment_catalog"))
    again = clean_equipment(once.withColumn("line_no", once.unit_cost.cast("long") * 0))
    assert sorted(once.collect()) == sorted(again.collect())


def test_negative_kept_count_fails_the_lazy_plan(spark):
    d = dt.date(2024, 1, 1)
    rows = [("S1", "L1", d, None, None, 0, "Winter", -1, 1, dt.datetime(2024, 1, 2))]
    with pytest.raises(Exception, match="units_requested"):
        clean_demand(spark.createDataFrame(rows, RAW_DEMAND)).collect()


def test_refused_snapshot_writes_nothing(spark, scratch, data_root):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    with pytest.raises(DataCheckError):
        jobs.clean_stock_snapshot(spark, odd)
    with pytest.raises(FileNotFoundError):
        published(spark, odd, "inventory_snapshot")


def test_clean_all_tables_counts(spark, scratch, sf0001):
    out = {r.table_name: r for r in jobs.clean_all_tables(spark, sf0001).collect()}
    assert set(out) == {"equipment_catalog", "rental_locations", "demand_weekly", "stock_snapshot"}
    assert all(r.rows_out <= r.rows_in for r in out.values())
    first = sorted(published(spark, sf0001, "fact_demand_weekly").collect())
    jobs.clean_all_tables(spark, sf0001).collect()
    assert first == sorted(published(spark, sf0001, "fact_demand_weekly").collect())


def test_stock_requires_positive_count(spark):
    rows = [("S1", "L1", 0, dt.datetime(2025, 3, 30), 1)]
    df = spark.createDataFrame(rows, "sku_id string, location_id string, on_hand_qty long, counted_at timestamp, line_no long")
    with pytest.raises(Exception, match="on_hand_qty"):
        clean_stock(df).collect()
