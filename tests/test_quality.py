"""Data-quality checks on small made-up tables."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from stockwise.operators import explore as ex
from stockwise.operators import quality as qc
from stockwise.plans import jobs
from stockwise.sources.raw import RAW_TABLES, raw_path

DEMAND = "sku_id string, location_id string, week_start_date date, production_type string, production_size string, production_count long, season string, units_requested long"


def demand(spark, units):
    d = dt.date(2024, 1, 1)
    return spark.createDataFrame(
        [(f"S{i}", "L", d, None, None, 0, "Winter", u) for i, u in enumerate(units)], DEMAND
    )


def test_quartiles_and_fence(spark):
    r = qc.iqr_outlier_summary(demand(spark, [1, 2, 4, 10])).first()
    assert (r.q1, r.q3, r.iqr, r.upper_fence) == (1.75, 5.5, 3.75, 16.75)
    assert r.rows_above == 0 and r.pct_above == 0.0
    stats = qc.describe_numeric({"demand_weekly": demand(spark, [1, 2, 4, 10])}, [("demand_weekly", "units_requested")]).first()
    assert (stats.q25, stats.q75, stats.std) == (1.75, 5.5, 4.03)


def test_histogram_edges(spark):
    equipment = spark.createDataFrame([(f"S{i}",) for i in range(4)], "sku_id string")
    rows = ex.demand_histogram(demand(spark, [0, 57, 58, 59]), equipment).collect()
    assert len(rows) == 29
    assert rows[0].row_count == 1 and rows[28].row_count == 2
    assert sum(r.row_count for r in rows) == 3


def test_conditional_nulls_and_duplicates(spark):
    d = dt.date(2024, 1, 1)
    rows = [
        ("S1", "L", d, None, None, 2, "Winter", 1),  # type missing while active
        ("S1", "L", d, None, None, 2, "Winter", 1),  # whole repeated line
        ("S1", "L", d, "Television", "Small", 1, "Winter", 3),  # same key, other values
        ("S2", "L", d, None, None, 0, "Winter", 0),
    ]
    df = spark.createDataFrame(rows, DEMAND)
    cal = spark.createDataFrame([("L", d, 1, None, None)], "location_id string, week_start_date date, production_count long, production_type string, production_size string")
    v = {r.table_name: r.violations for r in qc.conditional_null_check(df, cal).collect()}
    assert v == {"demand_weekly": 2, "production_calendar": 1}
    dup = qc.duplicate_row_count({"demand_weekly": df}).first()
    assert (dup.duplicate_rows, dup.duplicate_keys) == (1, 2)
    keys = qc.duplicate_demand_keys(df).collect()
    assert [(k.sku_id, k.n) for k in keys] == [("S1", 3)]


def test_label_domain_and_season(spark):
    d = dt.date(2024, 7, 1)
    rows = [("S1", "L", d, "Television", "Small", 1, "Summer", 1), ("S1", "L", d, None, None, 0, "winter", 1), ("S1", "L", d, None, None, 0, " Summer", 1)]
    df = spark.createDataFrame(rows, DEMAND)
    eq = spark.createDataFrame([("S1", "camera"), ("S2", None)], "sku_id string, equipment_category string")
    out = {(r.column_name, r.value): r.is_expected for r in qc.label_domain_check(eq, df).collect()}
    assert out[("equipment_category", "camera")] is False and out[("equipment_category", None)] is False
    assert out[("season", "Summer")] is True and out[("season", "winter")] is False
    assert ("production_type", None) not in out
    mism = {(r.expected_season, r.found_season): r.rows for r in qc.season_consistency_check(df).collect()}
    assert mism == {("Summer", "winter"): 1}


def test_equal_rows_with_missing_values_are_told_apart(spark):
    rows = [("L", None, "x", 1), ("L", "x", None, 1), (None, "x", None, 1), (None, "x", None, 1), (None, "x", None, 1)]
    df = spark.createDataFrame(rows, "location_id string, location_name string, note string, line_no long")
    found = qc.duplicate_row_count({"rental_locations": df}).first()
    assert (found.duplicate_rows, found.duplicate_keys) == (2, 3)


def test_profile_shows_the_delivered_columns(spark, sf0001, tmp_path):
    for name in RAW_TABLES:
        table = pq.read_table(raw_path(sf0001, name))
        if name == "stock_snapshot":
            table = table.append_column("counted_by", pa.array(["me"] * table.num_rows))
        pq.write_table(table, tmp_path / f"{name}.parquet")
    rows = [r for r in jobs.table_profile(spark, str(tmp_path)).collect() if r.table_name == "stock_snapshot"]
    assert ("counted_by", "string", 6) in {(r.column_name, r.data_type, r.column_count) for r in rows}


def test_report_holds_every_kind_of_finding(spark, sf0001):
    found = {r.check_name for r in jobs.raw_quality_report(spark, sf0001).collect()}
    assert {"expected_rows", "week_range", "statistic", "largest_outlier", "duplicate_keys", "orphan_rows", "outlier_fence"} <= found
