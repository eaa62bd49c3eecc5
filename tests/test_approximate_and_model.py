"""Queries without reference SQL: approximate aggregates against exact
brute-force counts, the forest against a planted signal, and shapes of the
feature and profile tables."""
from pyspark.sql import functions as F

from stockwise.functions import strip, utc_week_start
from stockwise.plans import jobs
from stockwise.plans.inputs import Inputs


def test_approx_distinct_skus_within_five_percent(spark, sf001):
    got = jobs.approx_distinct_skus_requested(spark, sf001)
    raw = Inputs(spark, sf001).raw("rental_requests")
    lines = raw.select(
        "request_id", strip("sku_id").alias("sku_id"), strip("location_id").alias("location_id"),
        utc_week_start("requested_at").alias("week_start_date"),
    ).filter(F.col("location_id").isNotNull()).dropDuplicates(["request_id"])
    exact = lines.groupBy("location_id", "week_start_date").agg(
        F.count(F.lit(1)).alias("exact_lines"), F.count_distinct("sku_id").alias("exact_skus")
    )
    joined = got.join(exact, ["location_id", "week_start_date"], "full_outer")
    bad = joined.filter(
        F.col("request_lines").isNull() | F.col("exact_lines").isNull() | (F.col("request_lines") != F.col("exact_lines"))
        | (F.abs(F.col("distinct_skus") - F.col("exact_skus")) > F.ceil(F.col("exact_skus") * 0.05))
    )
    assert bad.count() == 0


def test_approx_quantiles_within_rank_bound(spark, sf001):
    i = Inputs(spark, sf001)
    got = {r.equipment_category: r for r in jobs.approx_demand_quantiles(spark, sf001).collect()}
    rows = i.fact.select("sku_id", "units_requested").join(i.equipment.select("sku_id", "equipment_category"), "sku_id")
    values = {}
    for r in rows.collect():
        values.setdefault(r.equipment_category, []).append(r.units_requested)
    assert set(got) == set(values)
    for cat, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[cat].n_rows == n
        for p, q in ((0.25, got[cat].q1), (0.5, got[cat].median), (0.75, got[cat].q3)):
            ranks = [k + 1 for k, v in enumerate(vals) if v == q]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_table_profile_shape(spark, sf0001):
    rows = jobs.table_profile(spark, sf0001).collect()
    by_table = {}
    for r in rows:
        by_table.setdefault(r.table_name, []).append(r)
    assert set(by_table) == {"equipment_catalog", "rental_locations", "production_calendar", "demand_weekly", "rental_requests", "stock_snapshot"}
    demand = sorted(by_table["demand_weekly"], key=lambda r: r.ordinal)
    assert [r.column_name for r in demand][:3] == ["sku_id", "location_id", "week_start_date"]
    assert {r.data_type for r in demand} == {"string", "date", "bigint", "timestamp"}
    assert all(r.column_count == 10 for r in demand)


def test_feature_table_and_indicators(spark, sf0001):
    ft = jobs.forecast_feature_table(spark, sf0001)
    cols = set(ft.columns)
    assert {"lag_1", "lag_4", "rolling_4wk_std", "ma4_forecast", "sku_train_avg_demand", "week_of_year"} <= cols
    assert any(c.startswith("location_id_LOC-") for c in cols) and any(c.startswith("production_size_") for c in cols)
    stats = ft.agg(F.count_if(F.col("lag_4").isNull()), F.count_if(F.col("split") == "test"), F.min("week_start_date")).first()
    assert stats[0] == 0 and stats[1] > 0
    onehot = jobs.one_hot_features(spark, sf0001)
    ind = [c for c in onehot.columns if c.startswith("location_id_")]
    assert onehot.select(sum(F.col(f"`{c}`") for c in ind).alias("s")).distinct().collect()[0].s == 1
