"""Inventory policy on hand-made rows."""

import pytest
from pyspark.sql import functions as F

from stockwise.operators import inventory as inv

EQUIP = "sku_id string, equipment_name string, equipment_category string, lead_time_days int"


def policy(spark, stock, rate, lead_days, std, category="Camera"):
    s = spark.createDataFrame([("A", "L", stock)], "sku_id string, location_id string, on_hand_qty long")
    e = spark.createDataFrame([("A", "Kit", category, lead_days)], EQUIP)
    a = spark.createDataFrame([("A", "L", rate)], "sku_id string, location_id string, avg_weekly_forecast_demand double")
    err = spark.createDataFrame([(category, std)], "equipment_category string, std_error double")
    return inv.inventory_recommendations(s, e, a, err).first()


@pytest.mark.parametrize(
    "stock, rate, lead, std, safety, reorder_point, status, qty",
    [
        (6, 3.95, 17, 4.068692, 10.43, 20.02, "Critical", 14),
        (8, 3.69, 21, 2.356439, 6.71, 17.80, "Reorder Now", 10),
        (13, 3.72, 7, 5.790860, 9.53, 13.25, "Reorder Now", 0),
        (40, 3.45, 17, 4.068692, 10.43, 18.80, "OK", 0),
    ],
)
def test_policy_cases(spark, stock, rate, lead, std, safety, reorder_point, status, qty):
    r = policy(spark, stock, rate, lead, std)
    assert r.safety_stock == pytest.approx(safety, abs=0.01)
    assert r.reorder_point == pytest.approx(reorder_point, abs=0.02)
    assert (r.risk_status, r.reorder_qty_recommended) == (status, qty)


def test_tier_edges(spark):
    z = inv.z_score()
    # Stock exactly at safety stock is not Critical; exactly at the reorder point is OK.
    lead, std = 7, 1.0
    safety = z * std
    r = policy(spark, 0, 0.0, lead, std)
    assert r.risk_status == "Critical"
    s = spark.createDataFrame([("A", "L", 5)], "sku_id string, location_id string, on_hand_qty long")
    e = spark.createDataFrame([("A", "Kit", "Camera", 7)], EQUIP)
    rate_at_rp = 5 - safety  # reorder point = rate * 1 week + safety = 5
    a = spark.createDataFrame([("A", "L", rate_at_rp)], "sku_id string, location_id string, avg_weekly_forecast_demand double")
    err = spark.createDataFrame([("Camera", 5 / z)], "equipment_category string, std_error double")
    at_safety = inv.inventory_recommendations(s, e, a, err).first()
    assert at_safety.risk_status == "Reorder Now"
    err2 = spark.createDataFrame([("Camera", std)], "equipment_category string, std_error double")
    at_rp = inv.inventory_recommendations(s, e, a, err2).first()
    assert at_rp.risk_status == "OK" and at_rp.reorder_qty_recommended == 0


def test_zero_rate_gives_null_cover(spark):
    r = policy(spark, 10, 0.0, 14, 2.0)
    assert r.weeks_of_cover is None and r.risk_status is not None


def test_missing_forecast_gives_null_status_and_quantity(spark):
    s = spark.createDataFrame([("A", "L", 3)], "sku_id string, location_id string, on_hand_qty long")
    e = spark.createDataFrame([("A", "Kit", "Camera", 7)], EQUIP)
    a = spark.createDataFrame([], "sku_id string, location_id string, avg_weekly_forecast_demand double")
    err = spark.createDataFrame([("Camera", 1.0)], "equipment_category string, std_error double")
    r = inv.inventory_recommendations(s, e, a, err).first()
    assert r.risk_status is None and r.reorder_qty_recommended is None


def test_higher_service_level_never_lowers_safety_stock(spark):
    s = spark.createDataFrame([("A", "L", 3)], "sku_id string, location_id string, on_hand_qty long")
    e = spark.createDataFrame([("A", "Kit", "Camera", 9)], EQUIP)
    a = spark.createDataFrame([("A", "L", 2.0)], "sku_id string, location_id string, avg_weekly_forecast_demand double")
    err = spark.createDataFrame([("Camera", 3.0)], "equipment_category string, std_error double")
    levels = [0.8, 0.9, 0.95, 0.99]
    safety = [inv.inventory_recommendations(s, e, a, err, lv).first().safety_stock for lv in levels]
    assert safety == sorted(safety)


def test_reorder_priority_order(spark):
    rows = [
        ("A", "Kit", "L1", 1, 1.0, 1.0, 1.0, 1.0, "OK", 0),
        ("B", "Kit", "L1", 1, 1.0, 1.0, 1.0, 1.0, "Reorder Now", 2),
        ("C", "Kit", "L1", 1, 1.0, 1.0, 1.0, 1.0, "Critical", 1),
        ("D", "Kit", "L1", 1, 1.0, 1.0, 1.0, 1.0, "Critical", 5),
        ("E", "Kit", "L1", 1, 1.0, 1.0, 1.0, 1.0, None, None),
    ]
    cols = "sku_id string, equipment_name string, location_id string, on_hand_qty long, avg_weekly_forecast_demand double, lead_time_demand double, safety_stock double, reorder_point double, risk_status string, reorder_qty_recommended long"
    out = [r.sku_id for r in inv.reorder_priority(spark.createDataFrame(rows, cols)).collect()]
    assert out == ["D", "C", "B", "A", "E"]


def test_tier_counts_sum_to_snapshot(spark, sf0001, scratch):
    from stockwise.plans import jobs

    recs = jobs.inventory_recommendations(spark, sf0001)
    kpi = jobs.dashboard_kpi_summary(spark, sf0001).collect()
    tiers = sum(r.critical_count + r.reorder_now_count + r.ok_count for r in kpi)
    assert tiers == recs.filter(F.col("risk_status").isNotNull()).count()
    assert recs.count() == jobs.clean_stock_snapshot(spark, sf0001).count()
    assert recs.filter((F.col("risk_status") == "OK") & (F.col("reorder_qty_recommended") != 0)).count() == 0


def test_recent_window_boundary(spark):
    import datetime as dt

    from stockwise.operators.panel import recent_average

    weeks = [dt.date(2026, 5, 18), dt.date(2026, 5, 25), dt.date(2026, 8, 10)]
    df = spark.createDataFrame([("A", "L", w, u) for w, u in zip(weeks, [100, 2, 4])], "sku_id string, location_id string, week_start_date date, units_requested long")
    assert recent_average(df).first().recent_avg_weekly_demand == 3.0


def test_zero_recent_demand_sorts_first(spark):
    stock = spark.createDataFrame([("A", "L", 5), ("B", "L", 5)], "sku_id string, location_id string, on_hand_qty long")
    equip = spark.createDataFrame([("A", "Kit A", "Camera", 7), ("B", "Kit B", "Camera", 7)], EQUIP)
    locs = spark.createDataFrame([("L", "Depot")], "location_id string, location_name string")
    recent = spark.createDataFrame([("A", "L", 0.0), ("B", "L", 10.0)], "sku_id string, location_id string, recent_avg_weekly_demand double")
    rows = inv.lowest_weeks_of_cover(stock, equip, locs, recent).collect()
    assert [(r.sku_id, r.weeks_of_cover) for r in rows] == [("A", None), ("B", 0.5)]
