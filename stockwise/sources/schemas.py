"""Explicit schemas of the raw tables and of the clean star schema."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, DT, TS, B = StringType(), LongType(), IntegerType(), DoubleType(), DateType(), TimestampType(), BooleanType()

RAW_SCHEMAS: dict[str, StructType] = {
    "equipment_catalog": _schema(
        ("sku_id", S), ("equipment_name", S), ("equipment_category", S), ("unit_cost", D),
        ("supplier", S), ("lead_time_days", I), ("popularity_factor", D), ("line_no", L),
    ),
    "rental_locations": _schema(("location_id", S), ("location_name", S), ("line_no", L)),
    "production_calendar": _schema(
        ("location_id", S), ("week_start_date", DT), ("production_count", L),
        ("production_type", S), ("production_size", S),
    ),
    "demand_weekly": _schema(
        ("sku_id", S), ("location_id", S), ("week_start_date", DT), ("production_type", S),
        ("production_size", S), ("production_count", L), ("season", S), ("units_requested", L),
        ("line_no", L), ("loaded_at", TS),
    ),
    "rental_requests": _schema(
        ("request_id", L), ("sku_id", S), ("location_id", S), ("requested_at", TS),
        ("quantity", L), ("channel", S), ("received_at", TS), ("note", S),
    ),
    "stock_snapshot": _schema(
        ("sku_id", S), ("location_id", S), ("on_hand_qty", L), ("counted_at", TS), ("line_no", L),
    ),
    "replenishment_orders": _schema(
        ("order_line_id", L), ("sku_id", S), ("location_id", S), ("ordered_on", DT), ("units_ordered", L), ("received_on", DT),
    ),
}

# Clean star schema.
DIM_EQUIPMENT = _schema(
    ("sku_id", S), ("equipment_name", S), ("equipment_category", S), ("unit_cost", D),
    ("supplier", S), ("lead_time_days", I), ("popularity_factor", D),
)
DIM_LOCATION = _schema(("location_id", S), ("location_name", S))
FACT_DEMAND = _schema(
    ("sku_id", S), ("location_id", S), ("week_start_date", DT), ("production_type", S),
    ("production_size", S), ("production_count", L), ("season", S), ("units_requested", L),
    ("is_production_active", B), ("year", I), ("quarter", I), ("month", I), ("week_of_year", I),
)
INVENTORY_SNAPSHOT = _schema(("sku_id", S), ("location_id", S), ("on_hand_qty", L))

# Column lists of the dashboard exports, used to read them back.
DASHBOARD_INVENTORY_RISK = _schema(
    ("sku_id", S), ("equipment_name", S), ("equipment_category", S), ("location_id", S),
    ("location_name", S), ("on_hand_qty", L), ("avg_weekly_forecast_demand", D),
    ("lead_time_days", I), ("lead_time_demand", D), ("safety_stock", D), ("reorder_point", D),
    ("weeks_of_cover", D), ("risk_status", S), ("reorder_qty_recommended", L),
)
DASHBOARD_FORECAST_VS_ACTUAL = _schema(
    ("sku_id", S), ("equipment_name", S), ("equipment_category", S), ("location_id", S),
    ("location_name", S), ("week_start_date", DT), ("actual_demand", L),
    ("naive_forecast", D), ("ma4_forecast", D),
)
DASHBOARD_KPI_SUMMARY = _schema(
    ("equipment_category", S), ("sku_locations", L), ("critical_count", L),
    ("reorder_now_count", L), ("ok_count", L), ("total_units_to_reorder", L),
)
