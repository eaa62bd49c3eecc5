"""Physical plans: no Python evaluation, one exchange for the series windows,
filters reaching the Parquet scan."""

from stockwise.plans import jobs
from stockwise.plans.inputs import Inputs
from stockwise.operators import evaluate as ev


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs(spark, sf0001):
    for name in ("dashboard_inventory_risk", "dense_weekly_panel", "raw_quality_report", "late_request_report"):
        text = plan_text(getattr(jobs, name)(spark, sf0001)) if name != "dense_weekly_panel" else plan_text(Inputs(spark, sf0001).panel)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_series_windows_reuse_the_panel_partitioning(spark, sf0001):
    i = Inputs(spark, sf0001)
    bf = ev.baseline_forecasts(i.panel)
    text = bf._jdf.queryExecution().executedPlan().toString()
    # Grid pairs and weekly sums are both hash-partitioned by (sku_id, location_id):
    # between the series windows and the union that meets them there is no exchange.
    between = text[text.index("Window") : text.index("Union")]
    assert "Exchange" not in between
    assert "hashpartitioning(sku_id" in text


def test_filters_reach_the_scan(spark, sf0001):
    df = jobs.top_outliers(spark, sf0001)
    assert "PushedFilters: [IsNotNull(units_requested)" in df._jdf.queryExecution().executedPlan().toString()
    scan = jobs.late_request_report(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "note" not in scan.split("ReadSchema")[-1].split("\n")[0]


def test_unused_fact_columns_are_not_read(spark, sf0001):
    text = jobs.top_skus_by_demand(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    demand_scan = [line for line in text.split("\n") if "demand_weekly.parquet" in line][0]
    read = demand_scan.split("ReadSchema: ")[1]
    assert "units_requested" in read and "line_no" in read
    for unused in ("production_type", "season", "loaded_at"):
        assert unused not in read
