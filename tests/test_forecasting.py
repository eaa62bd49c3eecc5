"""Baselines, lags, split and metrics on hand-sized series."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockwise.operators import evaluate as ev
from stockwise.operators import features as fe
from stockwise.operators.demand import top_sku_rolling_trend


def series(spark, values_by_key):
    start = dt.date(2024, 1, 1)
    rows = [
        (sku, loc, start + dt.timedelta(weeks=i), v)
        for (sku, loc), values in values_by_key.items()
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, "sku_id string, location_id string, week_start_date date, units_requested long")


def test_naive_moving_average_and_std(spark):
    df = ev.baseline_forecasts(series(spark, {("A", "L1"): [2, 4, 6, 8, 10, 0]}))
    rows = df.orderBy("week_start_date").collect()
    assert [r.naive_forecast for r in rows] == [None, 2, 4, 6, 8, 10]
    assert [r.ma4_forecast for r in rows] == [None] * 4 + [5.0, 7.0]
    lag = fe.add_lag_features(series(spark, {("A", "L1"): [2, 4, 6, 8, 10, 0]})).orderBy("week_start_date").collect()
    assert [r.rolling_4wk_std for r in lag][:4] == [None] * 4
    assert [round(r.rolling_4wk_std, 4) for r in lag[4:]] == [2.5820, 2.5820]
    assert [r.lag_4 for r in lag] == [None] * 4 + [2, 4]


def test_series_never_mix(spark):
    both = series(spark, {("A", "L1"): [2, 4, 6, 8, 10, 0], ("B", "L1"): [100] * 6})
    rows = ev.baseline_forecasts(both).orderBy("sku_id", "week_start_date").collect()
    a, b = rows[:6], rows[6:]
    assert [r.ma4_forecast for r in a] == [None] * 4 + [5.0, 7.0]
    assert [r.ma4_forecast for r in b] == [None] * 4 + [100.0, 100.0]


def test_changing_a_later_week_never_changes_earlier_features(spark):
    base = [3, 1, 4, 1, 5, 9, 2, 6]
    changed = base[:5] + [90, 91, 92]
    f1 = fe.add_lag_features(ev.baseline_forecasts(series(spark, {("A", "L"): base}))).orderBy("week_start_date").collect()
    f2 = fe.add_lag_features(ev.baseline_forecasts(series(spark, {("A", "L"): changed}))).orderBy("week_start_date").collect()
    cols = ["naive_forecast", "ma4_forecast", "lag_1", "lag_2", "lag_3", "lag_4", "rolling_4wk_std"]
    for r1, r2 in zip(f1[:6], f2[:6]):
        assert [r1[c] for c in cols] == [r2[c] for c in cols]


def test_cutoff_and_split(spark):
    p = series(spark, {("A", "L"): list(range(20))})
    s = fe.time_split_summary(p).first()
    assert s.cutoff_date == dt.date(2024, 1, 1) + dt.timedelta(weeks=10)
    assert (s.train_rows, s.test_rows) == (10, 10)
    check = {r.split: r for r in fe.split_leakage_check(p).collect()}
    assert check["train"].last_week < check["test"].first_week


def test_split_needs_enough_weeks(spark):
    p = series(spark, {("A", "L"): list(range(5))})
    with pytest.raises(Exception, match="at least 10 distinct weeks"):
        fe.time_split_summary(p).collect()


def test_metrics_example(spark):
    h = spark.createDataFrame([(0, 1.0), (2, 2.0), (4, 1.0)], "units_requested long, ma4_forecast double")
    m = ev.forecast_metrics(h).first()
    assert (round(m.mae, 4), round(m.rmse, 4), round(m.wape, 4)) == (1.3333, 1.8257, 0.6667)
    zero = spark.createDataFrame([(0, 1.0), (0, 2.0)], "units_requested long, ma4_forecast double")
    assert ev.forecast_metrics(zero).first().wape is None


def test_residual_histogram_bins(spark):
    h = spark.createDataFrame([(v, 0.0) for v in (0, 1, 2, 40)], "units_requested long, ma4_forecast double")
    bins = ev.residual_histogram(h).orderBy("bin_index").collect()
    assert len(bins) == 40 and sum(b.row_count for b in bins) == 4
    assert [b.row_count for b in bins[:3]] == [1, 1, 1] and bins[-1].row_count == 1 and bins[-1].bin_upper == 40.0
    same = spark.createDataFrame([(3, 1.0), (3, 1.0)], "units_requested long, ma4_forecast double")
    one = ev.residual_histogram(same).orderBy("bin_index").collect()
    assert one[0].row_count == 2 and one[0].bin_lower == one[0].bin_upper == 2.0


def test_trend_frame_allows_partial_windows(spark):
    fact = series(spark, {("A", "L"): [2, 4, 6, 8, 10]})
    rows = top_sku_rolling_trend(fact).collect()
    assert [r.rolling_4wk_avg for r in rows] == [2.0, 3.0, 4.0, 5.0, 7.0]
