"""Jobs of one session share the staged holdout only while inputs are unchanged."""

import os
import shutil
import tempfile
import time

import pyarrow.parquet as pq

from stockwise.plans import jobs
from stockwise.sources.raw import RAW_TABLES, raw_path


def test_changed_inputs_are_not_served_stale(spark, sf0001):
    src = tempfile.mkdtemp(prefix="stockwise-src-")
    for name in RAW_TABLES:
        shutil.copyfile(raw_path(sf0001, name), os.path.join(src, f"{name}.parquet"))
    before = jobs.forecast_metrics(spark, src).first()
    assert jobs.forecast_metrics(spark, src).first() == before
    table = pq.read_table(raw_path(sf0001, "rental_requests"))
    time.sleep(0.01)
    pq.write_table(table.slice(0, table.num_rows // 2), os.path.join(src, "rental_requests.parquet"))
    after = jobs.forecast_metrics(spark, src).first()
    assert after != before
    assert jobs.forecast_metrics(spark, f"file:{src}").first() == after


def test_star_rows_stay_out_for_a_reason(spark):
    equipment = spark.createDataFrame([("a", "s"), ("b", None)], "sku_id string, supplier string")
    depots = spark.createDataFrame([("L1",)], "location_id string")
    other = spark.createDataFrame([("a", "L1", None), ("b", "L1", 1.0), ("a", "L2", 1.0)], "sku_id string, location_id string, weeks_of_cover double")
    tables = {n: other for n in jobs.STAR_TABLES} | {"dim_equipment": equipment, "dim_location": depots}
    found = {n: {tuple(r)[:2]: r.reason for r in df.collect()} for n, df in jobs.star_rows(tables).items()}
    assert found["dim_equipment"] == {("a", "s"): None, ("b", None): "missing supplier"}
    assert found["fact_demand_weekly"] == {("a", "L1"): None, ("b", "L1"): "unknown sku_id", ("a", "L2"): "unknown location_id"}
