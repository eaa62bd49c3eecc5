"""Assortment, replenishment, quarantine and forecasts under a production plan, on small rows made up for the tests and on the small tables."""

import datetime as dt
import math

import pytest

from stockwise.operators import depots, quarantine
from stockwise.operators.cleaning import clean_equipment, equipment_rules
from stockwise.plans import planning
from stockwise.sources.publish import published

SNAPSHOT = "sku_id string, location_id string, on_hand_qty long, line_no long"


def test_assortment_review(spark):
    old, new = dt.date(2025, 1, 6), dt.date(2025, 3, 3)
    panel = spark.createDataFrame(
        [("a", "L1", old, 4), ("a", "L1", new, 0), ("a", "L2", old, 0), ("a", "L2", new, 3), ("b", "L1", old, 1), ("b", "L1", new, 1),
         ("b", "L2", old, 0), ("b", "L2", new, 0), ("c", "L1", new, 0)],
        "sku_id string, location_id string, week_start_date date, units_requested long",
    )
    snapshot = spark.createDataFrame([(" a", "L1", None, 1), ("a", "L1", 5, 2), ("a", "L1", 7, 3), ("b", "L1", 2, 4), ("c", "L1", -1, 5)], SNAPSHOT)
    equipment = spark.createDataFrame([("a", 2.5), ("c", 1.0)], "sku_id string, unit_cost double")
    found = {tuple(r) for r in depots.assortment_review(panel, snapshot, equipment, new).collect()}
    assert found == {("a", "L1", "Idle", 0, old, 5, 12.5), ("a", "L2", "Not Stocked", 3, new, None, None), ("c", "L1", "Idle", 0, None, None, None)}


def test_replenishment_plan(spark):
    day = dt.date(2025, 1, 1)
    after = lambda n: day + dt.timedelta(days=n)
    snapshot = spark.createDataFrame([("a", "L1", 0, 1), ("a", "L1", 9, 2), ("a", "L2", 1, 3), ("b", "L1", None, 4), ("x", "L1", 3, 5)], SNAPSHOT)
    orders = spark.createDataFrame(
        [(1, "a ", "L1", day, 2, after(10)), (1, "a ", "L1", day, 2, after(10)), (2, "a", "L1", day, 2, after(18)), (3, "a", "L1", day, 1, after(-3)),
         (4, "a", "L1", day, 3, None), (5, "a", "L1", day, None, None)],
        "order_line_id long, sku_id string, location_id string, ordered_on date, units_ordered long, received_on date",
    )
    equipment = spark.createDataFrame([("a", "Lens", 7), ("b", "Lens", 7)], "sku_id string, equipment_category string, lead_time_days int")
    rates = spark.createDataFrame([("a", "L1", 4.0), ("a", "L2", 1.0)], "sku_id string, location_id string, avg_weekly_forecast_demand double")
    errors = spark.createDataFrame([("Lens", 0.5)], "equipment_category string, std_error double")
    found = {(r.sku_id, r.location_id): tuple(r)[2:] for r in depots.replenishment_plan(snapshot, orders, equipment, rates, errors).collect()}
    assert set(found) == {("a", "L1"), ("a", "L2"), ("x", "L1")}
    on_hand, on_order, days, point, order = found["a", "L1"]
    assert (on_hand, on_order, days, order) == (0, 3, 14.0, 6)
    assert point == pytest.approx(8 + 1.6448536269514722 * 0.5 * math.sqrt(2))
    assert found["a", "L2"][1:3] == (0, 7.0) and found["a", "L2"][4] == 1
    assert found["x", "L1"] == (3, 0, None, None, None)


def test_a_good_line_takes_the_place_of_a_bad_one(spark):
    columns = "sku_id string, equipment_name string, equipment_category string, unit_cost double, supplier string, lead_time_days int, popularity_factor double, line_no long"
    line = lambda sku, cost, days, number: (sku, "n", "Lens", cost, "s", days, 1.0, number)
    raw = spark.createDataFrame([line("a", None, 0, 1), line("a", None, 0, 1), line("a ", 3.0, 2, 2), line("b", float("nan"), 2, 3), line("c", 1.0, 1, 4)], columns)
    lines = quarantine.judged(raw, equipment_rules())
    assert {(r.sku_id, r.unit_cost) for r in clean_equipment(quarantine.good(lines)).collect()} == {("a", 3.0), ("c", 1.0)}
    found = sorted(tuple(r) for r in quarantine.findings(quarantine.bad(lines), "t").collect())
    assert found == [("t", 1, "lead_time_days", "out of range"), ("t", 1, "unit_cost", "missing"), ("t", 3, "unit_cost", "missing")]


def test_quarantine_publishes_all_tables(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    found = planning.clean_with_quarantine(spark, folder)
    assert found.count() == found.dropDuplicates(["table_name", "line_no", "column_name"]).count() > 0
    assert published(spark, folder, "inventory_snapshot").where("on_hand_qty IS NULL OR on_hand_qty <= 0").isEmpty()
    assert not published(spark, folder, "quarantined_stock_snapshot").isEmpty()


def test_forecast_accuracy_by_weeks_ahead(spark, sf0001):
    rows = planning.upcoming_forecast_accuracy(spark, sf0001).collect()
    assert sorted(r.weeks_ahead for r in rows) == list(range(1, 11)) and len({r.n_observations for r in rows}) == 1
    assert sum(r.rmse**2 for r in rows) < sum(r.last_value_rmse**2 for r in rows)
