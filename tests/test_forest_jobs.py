"""Every job that rests on the forest, with a few trees."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from stockwise.plans import jobs, planning
from stockwise.sources.publish import published


@pytest.fixture(scope="module", autouse=True)
def few_trees(spark):
    spark.conf.set("spark.stockwise.forest.trees", "5")
    yield
    spark.conf.unset("spark.stockwise.forest.trees")


def test_backtest_and_importances(spark, scratch, sf0001):
    rows = jobs.forecast_backtest(spark, sf0001)
    expected = jobs.baseline_forecasts(spark, sf0001).where(F.col("week_start_date") >= jobs.time_split(spark, sf0001).first().cutoff_date)
    keys = ["sku_id", "location_id", "week_start_date", "units_requested", "naive_forecast", "ma4_forecast"]
    assert rows.select(keys).exceptAll(expected.select(keys)).isEmpty() and rows.count() == expected.count()
    assert rows.where("rf_forecast IS NULL OR rf_forecast < 0 OR isnan(rf_forecast)").isEmpty()
    top = jobs.feature_importances(spark, sf0001).collect()
    assert len(top) == 10 and all(a.importance >= b.importance for a, b in zip(top, top[1:]))


def test_comparisons(spark, scratch, sf0001):
    assert jobs.forest_model_comparison(spark, sf0001).count() == 3
    assert planning.forest_error_by_week(spark, sf0001).count() == 10


def test_policy_follows_the_forest(spark, scratch, sf0001):
    rows = jobs.inventory_policy_run(spark, sf0001)
    plain = jobs.inventory_recommendations(spark, sf0001)
    keys = ["sku_id", "location_id", "on_hand_qty", "lead_time_weeks"]
    assert rows.select(keys).exceptAll(plain.select(keys)).isEmpty() and rows.count() == plain.count()
    assert rows.where("(risk_status = 'OK' AND reorder_qty_recommended <> 0) OR reorder_qty_recommended < 0").isEmpty()
    assert planning.forest_dashboards(spark, sf0001).agg(F.sum("sku_locations")).first()[0] == rows.where("equipment_category IS NOT NULL").count()


def test_star_load_is_rerunnable_and_keeps_its_keys(spark, scratch, sf0001):
    counts = {r.table_name: r for r in jobs.star_schema_load(spark, sf0001).collect()}
    assert set(counts) == set(jobs.STAR_TABLES)
    fact, equipment = (published(spark, sf0001, f"star/{t}") for t in ("fact_demand_weekly", "dim_equipment"))
    assert fact.count() == counts["fact_demand_weekly"].row_count
    assert fact.join(equipment, "sku_id", "left_anti").isEmpty()
    assert published(spark, sf0001, "star/quarantine").count() == sum(r.rejected_count for r in counts.values())
    again = {r.table_name: r for r in jobs.star_schema_load(spark, sf0001).collect()}
    assert again == counts and fact.exceptAll(published(spark, sf0001, "star/fact_demand_weekly")).isEmpty()


def test_refresh_reports_every_stage(spark, scratch, sf0001):
    report = jobs.end_to_end_refresh(spark, sf0001).collect()
    assert [r.stage for r in report] == ["validate", "clean", "panel", "forecast", "evaluate", "policy", "star_load", "export"]
    assert all(r.status == "ok" and r.rows > 0 for r in report)
