"""Lead-time trials and their cover on a small panel made up for the test."""

import datetime as dt
import math

from pyspark.sql import functions as F

from stockwise.operators import service_level as sl

WEEKS = [dt.date(2025, 1, 6) + dt.timedelta(weeks=k) for k in range(4)]


def test_trials_add_up_each_lead_time(spark):
    units = {"a": [5, 1, 2, 9], "b": [3, 3, 3, 3], "c": [1, 1, 1, 1]}
    holdout = spark.createDataFrame(
        [(sku, "L", w, u, 2.0) for sku, series in units.items() for w, u in zip(WEEKS, series)],
        "sku_id string, location_id string, week_start_date date, units_requested long, ma4_forecast double",
    )
    stock = spark.createDataFrame([("a", "L"), ("b", "L"), ("c", "L"), ("a", "elsewhere")], "sku_id string, location_id string")
    equipment = spark.createDataFrame(
        [("a", "Lens", 10.0, 8), ("b", "Lens", 100.0, 7), ("c", "Grip", 1.0, 29)],  # 2 weeks, 1 week, longer than the holdout
        "sku_id string, equipment_category string, unit_cost double, lead_time_days int",
    )
    trials = sl.lead_time_trials(holdout, stock, equipment)
    found = sorted((r.sku_id, r.week_start_date, r.lead_time_units) for r in trials.collect())
    assert found == [("a", WEEKS[0], 6), ("a", WEEKS[1], 3), ("a", WEEKS[2], 11), *(("b", w, 3) for w in WEEKS)]

    spread = spark.createDataFrame([("Lens", 1.0)], "equipment_category string, spread double")
    rows = sl.service_level_backtest(trials, spread, F.lit(WEEKS[0])).orderBy("service_level").collect()
    # Two weeks of forecast are 4 units, one week is 2; safety stock adds z * sqrt(weeks).
    assert [(r.equipment_category, r.trials) for r in rows] == [("Lens", 7)] * 3
    assert [round(r.covered_share * 7) for r in rows] == [5, 6, 6]
    z = 1.6448536269514722
    assert math.isclose(rows[1].safety_stock_value, z * math.sqrt(2) * 10 + z * 100)
