"""Jobs that turn forecasts and recommendations into plans: orders, transfers, upcoming demand and forest dashboards.

Every job takes (spark, source_dir), writes its tables and returns the main one.
"""

from __future__ import annotations

import datetime as dt

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from stockwise.config import NO_PRODUCTION, PANEL_KEY, SERIES_KEY
from stockwise.functions import strip
from stockwise.operators import dashboard as dash
from stockwise.operators import evaluate as ev
from stockwise.operators import depots, quarantine, replenishment
from stockwise.operators.panel import panel_weeks
from stockwise.operators.upcoming import accuracy_by_weeks_ahead, last_years_plan, upcoming_demand, upcoming_risk
from stockwise.plans import jobs
from stockwise.plans.inputs import Inputs
from stockwise.sources.publish import publish, replace, write_version
from stockwise.sources.tables import DataCheckError, stage


def stocked_pair_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The weekly panel of the SKU-depot pairs that were ever counted in stock, whatever the count."""
    i = Inputs(spark, source_dir)
    stocked = i.raw("stock_snapshot").select(*[strip(c).alias(c) for c in SERIES_KEY]).distinct()
    return replace(i.panel.join(stocked, list(SERIES_KEY), "left_semi").select(i.panel.columns), source_dir, "stocked_panel")


def supplier_purchase_orders(spark: SparkSession, source_dir: str, forest: bool = False) -> DataFrame:
    """What to buy from which supplier; also writes the lines per depot and a total per supplier.

    ``forest`` takes the recommendations of the random forest instead of the moving average's."""
    recs = (jobs.inventory_policy_run if forest else jobs.inventory_recommendations)(spark, source_dir)
    lines = replace(replenishment.order_lines(recs, Inputs(spark, source_dir).equipment), source_dir, "order_lines_priced")
    replace(lines.select("supplier", "sku_id", "location_id", "units"), source_dir, "order_lines")
    orders = replace(replenishment.purchase_orders(lines), source_dir, "purchase_orders")
    replace(replenishment.supplier_totals(orders), source_dir, "supplier_totals")
    return orders


def depot_transfer_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which units to move between depots before anything is bought."""
    recs = jobs.inventory_recommendations(spark, source_dir)
    return replace(replenishment.transfer_plan(recs), source_dir, "depot_transfers")


def _next_week(i: Inputs) -> dt.date:
    """The week after the data ends."""
    return panel_weeks(*i.week_bounds)[-1] + dt.timedelta(days=7)


def upcoming_demand_forecast(spark: SparkSession, source_dir: str, origin: dt.date | None = None) -> DataFrame:
    """Expected weekly demand for the ten weeks from ``origin`` on, by default the week after the data ends."""
    i = Inputs(spark, source_dir)
    return replace(upcoming_demand(i.panel, origin or _next_week(i)), source_dir, "upcoming_demand")


def upcoming_stock_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which stocked pairs run short in the coming ten weeks, when, and by when to order."""
    i = Inputs(spark, source_dir)
    forecast = upcoming_demand_forecast(spark, source_dir)
    return replace(upcoming_risk(i.stock, i.equipment, forecast, _next_week(i)), source_dir, "upcoming_stock_risk")


def upcoming_forecast_accuracy(spark: SparkSession, source_dir: str, origins: int = 4) -> DataFrame:
    """How far ahead the ten-week forecast can be trusted, measured from past dates ten weeks apart."""
    i = Inputs(spark, source_dir)
    dates = [_next_week(i) - dt.timedelta(weeks=10 * k) for k in range(1, origins + 1)]
    # The first weeks are too few to learn from.
    dates = [d for d in dates if d > panel_weeks(*i.week_bounds)[0] + dt.timedelta(weeks=1)]
    if not dates:
        raise DataCheckError("the panel is too short to look back ten weeks")
    return accuracy_by_weeks_ahead(stage(i.panel, "panel"), dates)


def planned_production_forecast(spark: SparkSession, source_dir: str, plan: DataFrame | None = None, origin: dt.date | None = None) -> DataFrame:
    """Expected demand for the ten weeks from ``origin`` on, given the productions planned at each depot.

    ``plan`` has one row for each location_id and week_start_date, with
    production_count, production_type and production_size; by default it is
    what each depot had a year earlier."""
    i = Inputs(spark, source_dir)
    panel, origin = stage(i.panel, "panel"), origin or _next_week(i)
    plan = stage(last_years_plan(panel, origin) if plan is None else plan, "production_plan")
    context = ["production_count", "production_type", "production_size"]
    forecast = upcoming_demand(panel, origin, plan=plan).drop("weeks_ahead")
    planned = forecast.join(plan.select("location_id", "week_start_date", *context), ["location_id", "week_start_date"], "left")
    planned = planned.fillna({"production_count": 0, "production_type": NO_PRODUCTION, "production_size": NO_PRODUCTION})
    return replace(planned.select(*PANEL_KEY, *context, "forecast_units"), source_dir, "planned_production_forecast")


def depot_assortment_review(spark: SparkSession, source_dir: str, recent_weeks: int = 12) -> DataFrame:
    """Equipment that a depot is asked for but doesn't stock, and stock that nobody asks for."""
    i = Inputs(spark, source_dir)
    recent_from = panel_weeks(*i.week_bounds)[-recent_weeks:][0]
    return depots.assortment_review(i.panel, i.raw("stock_snapshot"), i.equipment, recent_from)


def depot_replenishment_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each depot must order now, by its own delivery times and net of what is on order; written as a table."""
    i = Inputs(spark, source_dir)
    rates, errors = ev.average_forecast_demand(i.holdout), ev.error_by_category(i.holdout, i.equipment)
    plan = depots.replenishment_plan(i.raw("stock_snapshot"), i.raw("replenishment_orders"), i.equipment, rates, errors)
    return replace(plan, source_dir, "depot_replenishment")


def clean_with_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the four raw tables from their good lines and set the others aside, with the reason.

    The clean tables and one table of quarantined lines for each raw table with
    value rules are published together, or none. Returns one row per
    quarantined line and broken rule."""
    i = Inputs(spark, source_dir)
    versions, found = {}, []
    for name, (table, clean, rules) in jobs.CLEANERS.items():
        lines = quarantine.judged(i.raw(name), rules())
        versions[table] = write_version(clean(quarantine.good(lines)), source_dir, table)
        if rules():
            aside = f"quarantined_{name}"
            versions[aside] = write_version(quarantine.bad(lines), source_dir, aside)
    tables = publish(spark, source_dir, versions)
    for name in jobs.CLEANERS:
        if f"quarantined_{name}" in tables:
            found.append(quarantine.findings(tables[f"quarantined_{name}"], name))
    return reduce(DataFrame.unionByName, found)


FOREST_FORECASTS = ("naive_forecast", "ma4_forecast", "rf_forecast")


def forest_error_by_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accuracy of the forest and both baselines in each holdout week."""
    found = ev.error_by_week(jobs.forecast_backtest(spark, source_dir), FOREST_FORECASTS)
    return found.toDF(*[c.replace("_forecast_", "_") for c in found.columns])


def forest_dashboards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three dashboard tables by the forest's forecasts and policy; returns the headline figures."""
    i = Inputs(spark, source_dir)
    recs = jobs.inventory_policy_run(spark, source_dir)
    forecasts = jobs.forecast_backtest(spark, source_dir)
    risk = dash.dashboard_inventory_risk(recs, i.equipment, i.locations, i.stock)
    replace(risk, source_dir, "forest_dashboards/inventory_risk")
    compared = dash.dashboard_forecast_vs_actual(forecasts, i.equipment, i.locations, FOREST_FORECASTS)
    replace(compared, source_dir, "forest_dashboards/forecast_vs_actual")
    return replace(dash.dashboard_kpi_summary(recs, i.equipment), source_dir, "forest_dashboards/kpi_summary")
