"""Every query and stage of stockwise as a function of (spark, source_dir).

Analytic queries are lazy: they return a DataFrame plan over the raw tables.
Stage jobs (cleaning, panel, forecasting, policy, star load, exports) also
write their tables before returning them; they stage results in the shared
checkpoint folder and check them first, so a refused run replaces nothing.
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.config import FOREST_TREES, PANEL_KEY
from stockwise.functions import strip
from stockwise.operators import dashboard as dash
from stockwise.operators import demand as dem
from stockwise.operators import evaluate as ev
from stockwise.operators import explore as ex
from stockwise.operators import features as fe
from stockwise.operators import inventory as inv
from stockwise.operators import quality as qc
from stockwise.operators import requests as rq
from stockwise.operators import service_level as sl
from stockwise.operators.cleaning import (
    demand_rules,
    equipment_rules,
    stock_rules,
    clean_demand,
    clean_equipment,
    clean_locations,
    clean_stock,
)
from stockwise.operators.model import ForestParams, encode_features, feature_importances as forest_importances, fit_forest, score
from stockwise.operators.panel import panel_weeks, recent_average
from stockwise.operators.panel import stock_target_levels as target_levels
from stockwise.plans.inputs import CHECKED_RAW, Inputs, fingerprint
from stockwise.sources.raw import RAW_TABLES, delivered_schema
from stockwise.sources.schemas import (
    DASHBOARD_FORECAST_VS_ACTUAL,
    DASHBOARD_INVENTORY_RISK,
    DASHBOARD_KPI_SUMMARY,
)
from stockwise.sources.exports import is_complete, read_export, write_export
from stockwise.sources.publish import publish, replace, write_version
from stockwise.sources.tables import DataCheckError, stage, table_path, violations

# ---------------------------------------------------------------- checks


def table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shape and types of every raw table."""
    schemas = {name: delivered_schema(spark, source_dir, name) for name in RAW_TABLES}
    return qc.table_profile(spark, Inputs(spark, source_dir).raw_tables(), schemas)


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return qc.table_row_counts(Inputs(spark, source_dir).raw_tables())


def null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return qc.null_counts(Inputs(spark, source_dir).raw_tables())


def conditional_null_check(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return qc.conditional_null_check(i.raw("demand_weekly"), i.raw("production_calendar"))


def duplicate_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return qc.duplicate_row_count(Inputs(spark, source_dir).raw_tables())


def duplicate_demand_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return qc.duplicate_demand_keys(Inputs(spark, source_dir).raw("demand_weekly"))


def panel_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return qc.panel_completeness(i.raw("demand_weekly"), i.raw("stock_snapshot"))


def week_date_range_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return qc.week_date_range_check(Inputs(spark, source_dir).raw("demand_weekly"))


def cardinality_check(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return qc.cardinality_check(i.raw("equipment_catalog"), i.raw("rental_locations"), i.raw("demand_weekly"), i.raw("stock_snapshot"))


def season_consistency_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return qc.season_consistency_check(Inputs(spark, source_dir).raw("demand_weekly"))


def orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return qc.orphan_keys(i.raw("demand_weekly"), i.raw("equipment_catalog"), i.raw("rental_locations"))


def orphan_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return qc.orphan_row_counts(i.raw("demand_weekly"), i.raw("equipment_catalog"))


def pair_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return qc.pair_coverage(i.raw("demand_weekly"), i.raw("stock_snapshot"))


def label_domain_check(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return qc.label_domain_check(i.raw("equipment_catalog"), i.raw("demand_weekly"))


def range_check(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return qc.range_check(i.raw("equipment_catalog"), i.raw("demand_weekly"), i.raw("stock_snapshot"))


def describe_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    return qc.describe_numeric(Inputs(spark, source_dir).raw_tables(("equipment_catalog", "demand_weekly", "stock_snapshot")))


def iqr_outlier_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return qc.iqr_outlier_summary(Inputs(spark, source_dir).raw("demand_weekly"))


def top_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    demand = i.raw("demand_weekly")
    fence = qc.demand_fence(demand).select("upper_fence").scalar()
    return qc.top_outliers(demand, i.raw("equipment_catalog"), fence)


def value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return qc.value_counts(Inputs(spark, source_dir).fact)


def raw_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every data-quality finding over the raw catalogue, locations, demand and
    stock, in one long table: (check_name, table_name, subject, value).

    A report only: it changes nothing and never stops the run.  Per-column
    facts (rows, NULLs, distinct values, impossible values, calendar range)
    come from one wide aggregate per table; only duplicates, orphans, label
    domains, season mismatches and the outlier fence need passes of their own.
    """
    i = Inputs(spark, source_dir)
    eq, loc, dem_, st = (i.raw(n) for n in CHECKED_RAW)
    tables = {"equipment_catalog": eq, "rental_locations": loc, "demand_weekly": dem_, "stock_snapshot": st}
    extra = {
        "equipment_catalog": {
            "range_violation:unit_cost <= 0": F.count_if(F.col("unit_cost") <= 0),
            "range_violation:lead_time_days <= 0": F.count_if(F.col("lead_time_days") <= 0),
            "distinct_values:sku_id": F.count_distinct("sku_id"),
            "distinct_values:equipment_category": F.count_distinct("equipment_category"),
        },
        "rental_locations": {"distinct_values:location_id": F.count_distinct("location_id")},
        "demand_weekly": {
            "range_violation:units_requested < 0": F.count_if(F.col("units_requested") < 0),
            "range_violation:production_count < 0": F.count_if(F.col("production_count") < 0),
            "conditional_null:production_type": F.count_if(F.col("production_type").isNull() & (F.col("production_count") != 0)),
            "distinct_values:sku_id": F.count_distinct("sku_id"),
            "distinct_values:location_id": F.count_distinct("location_id"),
            "distinct_weeks:week_start_date": F.count_distinct("week_start_date"),
            "non_monday_dates:week_start_date": F.count_distinct(F.when(F.weekday("week_start_date") != 0, F.col("week_start_date"))),
        },
        "stock_snapshot": {
            "range_violation:on_hand_qty <= 0": F.count_if(F.col("on_hand_qty") <= 0),
            "distinct_values:sku_id": F.count_distinct("sku_id"),
            "distinct_values:location_id": F.count_distinct("location_id"),
        },
    }

    def long(name: str, df: DataFrame) -> DataFrame:
        aggs = {"row_count:rows": F.count(F.lit(1))}
        aggs.update({f"null_count:{c}": F.count_if(F.col(c).isNull()) for c in df.columns})
        aggs.update(extra[name])
        wide = df.agg(*[a.cast("double").alias(k) for k, a in aggs.items()])
        out = wide.unpivot([], [f"`{k}`" for k in aggs], "item", "value")
        parts = F.split(F.col("item"), ":", 2)
        return out.select(
            parts[0].alias("check_name"), F.lit(name).alias("table_name"), parts[1].alias("subject"), "value"
        ).filter((F.col("check_name") != "null_count") | (F.col("value") > 0))

    def rows(check: str, df: DataFrame, table, subject, value) -> DataFrame:
        as_col = lambda v: F.col(v) if isinstance(v, str) and v in df.columns else F.lit(v)
        return df.select(
            F.lit(check).alias("check_name"),
            as_col(table).cast("string").alias("table_name"),
            as_col(subject).cast("string").alias("subject"),
            F.col(value).cast("double").alias("value"),
        )

    dup = qc.duplicate_row_count(tables)
    pairs = qc.pair_coverage(dem_, st)
    iqr = qc.iqr_outlier_summary(dem_)
    labels = qc.label_domain_check(eq, dem_).filter(~F.col("is_expected")).select(
        "table_name", F.concat_ws("=", "column_name", F.coalesce("value", F.lit("NULL"))).alias("subject"), F.lit(1).alias("one")
    )
    seasons = qc.season_consistency_check(dem_).select(
        F.concat_ws(" vs ", "expected_season", "found_season").alias("subject"), "rows"
    )
    panel = qc.panel_completeness(dem_, st)
    weeks = qc.week_date_range_check(dem_).select(F.explode(F.array("first_week", "last_week")).alias("week"), F.lit(1).alias("one"))
    statistics = ("n", "mean", "std", "min", "q25", "q50", "q75", "max")
    described = qc.describe_numeric(tables).select(
        "table_name", "column_name", *[F.col(c).cast("double").alias(c) for c in statistics]
    ).unpivot(["table_name", "column_name"], list(statistics), "statistic", "value")
    described = described.select("table_name", F.concat_ws(":", "column_name", "statistic").alias("subject"), "value")
    largest = qc.top_outliers(dem_, eq, iqr.select("upper_fence").scalar()).select(
        F.concat_ws(", ", "sku_id", "location_id", "week_start_date", "equipment_category", "production_size").alias("subject"), "units_requested"
    )
    parts = [long(name, df) for name, df in tables.items()] + [
        rows("expected_rows", panel, "table_name", "complete panel", "expected_rows"),
        rows("week_range", weeks, "demand_weekly", "week", "one"),
        rows("statistic", described, "table_name", "subject", "value"),
        rows("largest_outlier", largest, "demand_weekly", "subject", "units_requested"),
        rows("duplicate_rows", dup, "table_name", "whole row", "duplicate_rows"),
        rows("duplicate_keys", dup, "table_name", "key", "duplicate_keys"),
        rows("orphan_rows", qc.orphan_row_counts(dem_, eq), "demand_weekly", "sku_id", "orphaned_rows"),
        rows("orphan_location", qc.orphan_keys(dem_, eq, loc).filter(F.col("column_name") == "location_id").withColumn("one", F.lit(1)), "demand_weekly", "key_value", "one"),
        rows("snapshot_only_pairs", pairs, "stock_snapshot", "pairs", "snapshot_only_pairs"),
        rows("demand_only_pairs", pairs, "demand_weekly", "pairs", "demand_only_pairs"),
        rows("unexpected_label", labels, "table_name", "subject", "one"),
        rows("season_mismatch", seasons, "demand_weekly", "subject", "rows"),
        rows("outlier_fence", iqr, "demand_weekly", "units_requested", "upper_fence"),
        rows("rows_above_fence", iqr, "demand_weekly", "units_requested", "rows_above"),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


# ---------------------------------------------------------------- cleaning

CLEANERS = {
    "equipment_catalog": ("dim_equipment", partial(clean_equipment, guard=False), equipment_rules),
    "rental_locations": ("dim_location", clean_locations, dict),
    "demand_weekly": ("fact_demand_weekly", partial(clean_demand, guard=False), demand_rules),
    "stock_snapshot": ("inventory_snapshot", partial(clean_stock, guard=False), stock_rules),
}


def _checked_clean(i: Inputs, raw_name: str) -> tuple[str, int]:
    """Write a new version of one clean table, which readers don't see yet, and check it.

    One aggregate over the written rows counts them and every rule failure.
    Returns (folder, rows)."""
    table, cleaner, make_rules = CLEANERS[raw_name]
    path = write_version(cleaner(i.raw(raw_name)), i.source_dir, table)
    counts = violations(i.spark.read.parquet(path), {"_rows": F.lit(False), **make_rules()})
    bad = {k: v for k, v in counts.items() if k != "_rows" and v}
    if bad:
        raise DataCheckError(f"cleaning {raw_name}: rows failing checks {bad}")
    return path, counts["_rows"]


def _clean_and_write(spark: SparkSession, source_dir: str, raw_name: str) -> DataFrame:
    path, _ = _checked_clean(Inputs(spark, source_dir), raw_name)
    table = CLEANERS[raw_name][0]
    return publish(spark, source_dir, {table: path})[table]


def clean_equipment_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean_and_write(spark, source_dir, "equipment_catalog")


def clean_rental_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean_and_write(spark, source_dir, "rental_locations")


def clean_demand_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean_and_write(spark, source_dir, "demand_weekly")


def clean_stock_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean_and_write(spark, source_dir, "stock_snapshot")


def _in_parallel(tasks: dict[str, object]) -> dict[str, object]:
    """Run independent Spark jobs from several threads; Spark schedules them
    side by side, so small tables do not wait for each other."""
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def clean_tables(i: Inputs) -> dict[str, tuple[str, int]]:
    """Run all four cleaners and their checks.  Returns (folder, rows) of the
    new versions by table name; nothing is published yet."""
    made = _in_parallel({name: (lambda n=name: _checked_clean(i, n)) for name in CLEANERS})
    return {CLEANERS[name][0]: found for name, found in made.items()}


def clean_all_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean and write all four tables (all or none); rows in and out per table."""
    i = Inputs(spark, source_dir)
    made = clean_tables(i)
    publish(spark, source_dir, {table: path for table, (path, _) in made.items()})
    counts = reduce(
        lambda a, b: a.unionByName(b),
        [i.raw(name).agg(F.count(F.lit(1)).alias("rows_in")).select(F.lit(name).alias("table_name"), "rows_in") for name in CLEANERS],
    )
    rows_out = spark.createDataFrame([(name, made[CLEANERS[name][0]][1]) for name in CLEANERS], "table_name string, rows_out long")
    return counts.join(F.broadcast(rows_out), "table_name").select("table_name", "rows_in", "rows_out")


# ---------------------------------------------------------------- panel


def dense_weekly_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write the dense weekly panel."""
    return replace(Inputs(spark, source_dir).panel, source_dir, "weekly_panel")


def stock_target_levels(spark: SparkSession, source_dir: str, factor: float = 1.0) -> DataFrame:
    i = Inputs(spark, source_dir)
    return target_levels(i.panel, factor, latest=F.lit(panel_weeks(*i.week_bounds)[-1]))


# ---------------------------------------------------------------- demand analytics


def top_skus_by_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return dem.top_skus_by_demand(i.fact, i.equipment)


def category_demand_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return dem.category_demand_rank(i.fact, i.equipment)


def location_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return dem.location_demand(i.fact, i.locations)


def sku_volatility_pop(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return dem.sku_volatility_pop(i.fact, i.equipment)


def production_type_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    return dem.production_type_effect(Inputs(spark, source_dir).fact)


def production_size_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    return dem.production_size_effect(Inputs(spark, source_dir).fact)


def top_sku_rolling_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return dem.top_sku_rolling_trend(Inputs(spark, source_dir).fact)


def top_category_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return dem.top_category_locations(i.fact, i.equipment, i.locations)


def demand_source_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per SKU and depot: units in the delivered weekly demand against units in
    the request-log panel."""
    i = Inputs(spark, source_dir)
    return dem.source_reconciliation(i.fact, i.panel)


def approx_demand_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return rq.approx_demand_quantiles(i.fact, i.equipment)


# ---------------------------------------------------------------- exploration


def demand_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return ex.demand_histogram(i.fact, i.equipment)


def demand_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return ex.demand_shares(i.fact, i.equipment)


def weekly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return ex.weekly_trend(i.fact, i.equipment)


def yearly_weekly_average(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return ex.yearly_weekly_average(i.fact, i.equipment)


def monthly_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return ex.monthly_seasonality(i.fact, i.equipment)


def peak_trough_month(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return ex.peak_trough_month(i.fact, i.equipment)


def category_location_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return ex.category_location_totals(i.fact, i.equipment)


def sku_volatility_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return ex.sku_volatility_sample(i.fact, i.equipment)


def category_production_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return ex.category_production_pivot(i.fact, i.equipment)


# ---------------------------------------------------------------- request log


def late_request_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return rq.late_request_report(Inputs(spark, source_dir).raw("rental_requests"))


def approx_distinct_skus_requested(spark: SparkSession, source_dir: str) -> DataFrame:
    return rq.approx_distinct_skus_requested(Inputs(spark, source_dir).raw("rental_requests"))


def request_channel_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Request lines, units and line share per depot and ordering channel."""
    return rq.channel_mix(Inputs(spark, source_dir).raw("rental_requests"))


# ---------------------------------------------------------------- forecasting


def time_split(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return fe.time_split_summary(i.panel, cutoff=i.cutoff)


def split_leakage_check(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return fe.split_leakage_check(i.panel, cutoff=i.cutoff)


def baseline_forecasts(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.baseline_forecasts(Inputs(spark, source_dir).panel)


def series_lag_features(spark: SparkSession, source_dir: str) -> DataFrame:
    p = fe.add_lag_features(Inputs(spark, source_dir).panel)
    return p.select(*PANEL_KEY, "lag_1", "lag_2", "lag_3", "lag_4", "rolling_4wk_std")


def sku_train_average(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return fe.sku_train_average(i.panel, i.cutoff)


def one_hot_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Panel keys with one 0/1 column per level of category, location,
    production type and size."""
    i = Inputs(spark, source_dir)
    rows = i.panel.join(i.equipment.select("sku_id", "equipment_category"), "sku_id", "left")
    names = list(fe.indicator_names(i.levels).values())
    return fe.add_one_hot(rows, i.levels).select(*PANEL_KEY, *names)


def forecast_feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    table, features = fe.feature_table(fe.feature_rows(i.panel, i.equipment, i.cutoff), i.levels)
    return table.select(*PANEL_KEY, "split", "units_requested", *features)


def series_trace(spark: SparkSession, source_dir: str, sku_id: str | None = None, location_id: str = "LOC-01", n: int = 8) -> DataFrame:
    """The first ``n`` weeks of one series that have both baselines."""
    i = Inputs(spark, source_dir)
    sku = F.lit(sku_id) if sku_id else i.raw("equipment_catalog").agg(F.min(strip("sku_id"))).scalar()
    series = ev.baseline_forecasts(i.panel.filter((F.col("sku_id") == sku) & (F.col("location_id") == location_id)))
    return (
        series.filter(F.col("naive_forecast").isNotNull() & F.col("ma4_forecast").isNotNull())
        .orderBy("week_start_date")
        .limit(n)
        .select("week_start_date", "units_requested", "naive_forecast", "ma4_forecast")
    )


def _holdout(i: Inputs) -> DataFrame:
    return i.holdout


def forecast_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.forecast_metrics(_holdout(Inputs(spark, source_dir)))


def model_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.model_comparison(_holdout(Inputs(spark, source_dir)))


def error_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Moving-average error per category; written as a table."""
    i = Inputs(spark, source_dir)
    errors = replace(ev.error_by_category(_holdout(i), i.equipment), source_dir, "forecast_error_by_category")
    return errors.orderBy(F.desc_nulls_last("wape"), "equipment_category")


def residual_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.residual_summary(_holdout(Inputs(spark, source_dir)))


def residual_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.residual_histogram(_holdout(Inputs(spark, source_dir)))


def actual_vs_predicted(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.actual_vs_predicted(_holdout(Inputs(spark, source_dir)))


def prediction_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return ev.prediction_coverage(_holdout(i), i.equipment)


def average_forecast_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.average_forecast_demand(_holdout(Inputs(spark, source_dir)))


def forecast_error_by_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Naive and moving-average MAE and WAPE per holdout week."""
    return ev.error_by_week(_holdout(Inputs(spark, source_dir)))


# ---------------------------------------------------------------- forest

_FORESTS: dict[tuple, tuple] = {}
_FOREST_LOCK = threading.Lock()


def _forest_run(spark: SparkSession, source_dir: str):
    """Fit the forest once per session, state of the raw tables and parameters.

    The feature table is staged to shared storage first: tree growth passes
    over it once per level, and a lost executor re-reads files instead of
    rebuilding the panel.  Concurrent callers wait for one fit rather than
    training twice.  ``spark.stockwise.forest.trees`` changes the number of
    trees.  Returns (model, features, staged predictions)."""
    params = ForestParams(num_trees=int(spark.conf.get("spark.stockwise.forest.trees", str(FOREST_TREES))))
    key = (spark.sparkContext.applicationId, fingerprint(spark, source_dir), params)
    with _FOREST_LOCK:
        if key not in _FORESTS:
            _FORESTS[key] = _fit_and_score(spark, source_dir, params)
        return _FORESTS[key]


def _fit_and_score(spark: SparkSession, source_dir: str, params: ForestParams):
    i = Inputs(spark, source_dir)
    columns = [*PANEL_KEY, "split", "units_requested", *fe.BASE_FEATURES, *fe.ONE_HOT_COLUMNS]
    staged = stage(fe.feature_rows(i.panel, i.equipment, i.cutoff).select(*dict.fromkeys(columns)), "features")
    sides = staged.groupBy("split").agg(F.min("week_start_date").alias("lo"), F.max("week_start_date").alias("hi"))
    bounds = {r["split"]: (r["lo"], r["hi"]) for r in sides.collect()}
    if "train" not in bounds or "test" not in bounds or not bounds["train"][1] < bounds["test"][0]:
        raise DataCheckError(f"train and holdout weeks overlap or a side is empty: {bounds}")
    encoded, features = encode_features(staged, fe.BASE_FEATURES, fe.ONE_HOT_COLUMNS)
    model = fit_forest(encoded.filter(F.col("split") == "train"), params)
    preds = score(model, encoded.filter(F.col("split") == "test")).select(
        *PANEL_KEY, "units_requested", "naive_forecast", "ma4_forecast",
        F.greatest(F.col("rf_forecast"), F.lit(0.0)).alias("rf_forecast"),
    )
    preds = stage(preds, "predictions")
    return model, features, preds


def forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split, baselines, features, one global forest; writes the prediction
    table and the forecast results (predictions without actuals)."""
    _, _, preds = _forest_run(spark, source_dir)
    tables = {"predictions": preds, "forecast_results": preds.drop("units_requested")}
    return publish(spark, source_dir, {name: write_version(df, source_dir, name) for name, df in tables.items()})["predictions"]


def feature_importances(spark: SparkSession, source_dir: str) -> DataFrame:
    model, features, _ = _forest_run(spark, source_dir)
    return forest_importances(model, features, spark)


def forest_model_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    _, _, preds = _forest_run(spark, source_dir)
    return ev.model_comparison(preds, ("naive_forecast", "ma4_forecast", "rf_forecast"))


def inventory_policy_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forest-based policy: the forest's category error and mean holdout
    forecast drive safety stock, reorder point, tier and quantity.  Writes the
    forest error table and the recommendations."""
    i = Inputs(spark, source_dir)
    _, _, preds = _forest_run(spark, source_dir)
    errors = replace(ev.error_by_category(preds, i.equipment, "rf_forecast"), source_dir, "forest_error_by_category")
    rate = ev.average_forecast_demand(preds, "rf_forecast")
    recs = inv.inventory_recommendations(i.stock, i.equipment, rate, errors)
    return replace(recs, source_dir, "forest_inventory_recommendations")


# ---------------------------------------------------------------- inventory


def _recent(i: Inputs) -> DataFrame:
    """Recent demand in the fact; cleaning keeps every week, so the raw table tells the latest."""
    return recent_average(i.fact, latest=i.raw("demand_weekly").agg(F.max("week_start_date")).scalar())


def recent_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    return _recent(Inputs(spark, source_dir))


def lowest_weeks_of_cover(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return inv.lowest_weeks_of_cover(i.stock, i.equipment, i.locations, _recent(i))


def quick_risk_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return inv.quick_risk_flag(i.stock, i.equipment, i.locations, _recent(i))


def _recommendations(i: Inputs) -> DataFrame:
    h = _holdout(i)
    return inv.inventory_recommendations(
        i.stock, i.equipment, ev.average_forecast_demand(h), ev.error_by_category(h, i.equipment)
    )


def inventory_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Moving-average policy per stocked pair; written as a table."""
    return replace(_recommendations(Inputs(spark, source_dir)), source_dir, "inventory_recommendations")


def service_level_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often forecast plus safety stock covered the lead time in past weeks, and what each level costs."""
    i = Inputs(spark, source_dir)
    spread = sl.forecast_spread(ev.baseline_forecasts(i.panel), i.equipment, i.cutoff)
    return sl.service_level_backtest(sl.lead_time_trials(i.holdout, i.stock, i.equipment), spread, i.cutoff)


def risk_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return inv.risk_by_category(_recommendations(Inputs(spark, source_dir)))


def reorder_priority(spark: SparkSession, source_dir: str) -> DataFrame:
    return inv.reorder_priority(_recommendations(Inputs(spark, source_dir)))


# ---------------------------------------------------------------- dashboards


def dashboard_inventory_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which SKU-locations are at risk of running short, and how much to reorder."""
    i = Inputs(spark, source_dir)
    return dash.dashboard_inventory_risk(_recommendations(i), i.equipment, i.locations, i.stock)


def dashboard_forecast_vs_actual(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return dash.dashboard_forecast_vs_actual(_holdout(i), i.equipment, i.locations)


def dashboard_kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return dash.dashboard_kpi_summary(_recommendations(i), i.equipment)


EXPORTS = {
    "dashboard_inventory_risk.csv": (dashboard_inventory_risk, DASHBOARD_INVENTORY_RISK),
    "dashboard_forecast_vs_actual.csv": (dashboard_forecast_vs_actual, DASHBOARD_FORECAST_VS_ACTUAL),
    "dashboard_kpi_summary.csv": (dashboard_kpi_summary, DASHBOARD_KPI_SUMMARY),
}


def export_dir(spark: SparkSession, source_dir: str) -> str:
    return table_path(spark, source_dir, "exports")


def read_dashboard(spark: SparkSession, source_dir: str, file_name: str) -> DataFrame:
    """Read an exported dashboard back with its header and explicit schema."""
    return read_export(spark, f"{export_dir(spark, source_dir)}/{file_name}", EXPORTS[file_name][1])


def dashboard_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the three dashboards as headed CSV for the BI tool, replacing
    earlier exports.  See :mod:`stockwise.sources.exports` for the files."""

    def export(file_name: str) -> None:
        write_export(EXPORTS[file_name][0](spark, source_dir), f"{export_dir(spark, source_dir)}/{file_name}")

    _in_parallel({name: (lambda n=name: export(n)) for name in EXPORTS})
    parts = [
        read_dashboard(spark, source_dir, name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("file_name"), "row_count")
        for name in EXPORTS
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def export_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the exported files as they are and report sign-off counts; export first only where there are none."""
    if not all(is_complete(spark, f"{export_dir(spark, source_dir)}/{name}") for name in EXPORTS):
        dashboard_export(spark, source_dir)
    risk = read_dashboard(spark, source_dir, "dashboard_inventory_risk.csv")
    fva = read_dashboard(spark, source_dir, "dashboard_forecast_vs_actual.csv")
    kpi = read_dashboard(spark, source_dir, "dashboard_kpi_summary.csv")
    s = F.col("risk_status")
    r = risk.agg(
        F.count(F.lit(1)).alias("risk_rows"),
        F.coalesce(F.sum("reorder_qty_recommended"), F.lit(0)).cast("long").alias("total_units_to_reorder"),
        F.count_if(s == "Critical").alias("critical"),
        F.count_if(s == "Reorder Now").alias("reorder_now"),
        F.count_if(s == "OK").alias("ok"),
    ).select(
        "risk_rows",
        fva.agg(F.count(F.lit(1))).scalar().alias("forecast_rows"),
        kpi.agg(F.count(F.lit(1))).scalar().alias("kpi_rows"),
        "total_units_to_reorder", "critical", "reorder_now", "ok",
    )
    names = ["risk_rows", "forecast_rows", "kpi_rows", "total_units_to_reorder", "critical", "reorder_now", "ok"]
    return r.unpivot([], names, "check_name", "value").select("check_name", F.col("value").cast("long"))


# ---------------------------------------------------------------- star schema

PRIMARY_KEYS = {
    "dim_equipment": ("sku_id",),
    "dim_location": ("location_id",),
    "fact_demand_weekly": PANEL_KEY,
    "inventory_snapshot": ("sku_id", "location_id"),
}


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """NOT NULL, primary-key and foreign-key violations of the four clean tables."""
    dims = {"sku_id": tables["dim_equipment"].select("sku_id"), "location_id": tables["dim_location"].select("location_id")}
    parts = []
    for name, df in tables.items():
        pk_groups = df.groupBy(*PRIMARY_KEYS[name]).count().agg(F.count(F.lit(1))).scalar()
        wide = df.agg(
            *[F.count_if(F.col(c).isNull()).alias(f"not_null:{c}") for c in df.columns],
            (F.count(F.lit(1)) - pk_groups).alias("primary_key"),
        )
        cols = [f"not_null:{c}" for c in df.columns] + ["primary_key"]
        if name in ("fact_demand_weekly", "inventory_snapshot"):
            for key, dim in dims.items():
                orphans = df.select(key).join(dim, key, "left_anti").agg(F.count(F.lit(1))).scalar()
                wide = wide.withColumn(f"foreign_key:{key}", orphans)
                cols.append(f"foreign_key:{key}")
        long = wide.select(*[F.col(f"`{c}`") for c in cols]).unpivot([], cols, "constraint_name", "violations")
        parts.append(long.select(F.lit(name).alias("table_name"), "constraint_name", F.col("violations").cast("long")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def constraint_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the star schema's constraints.  Each table is cleaned once,
    whatever the number of constraints on it."""
    made = clean_tables(Inputs(spark, source_dir))
    return constraint_violations({table: spark.read.parquet(path) for table, (path, _) in made.items()})


STAR_TABLES = ("dim_equipment", "dim_location", "fact_demand_weekly", "inventory_snapshot", "forecast_results", "inventory_recommendations")


MAY_BE_MISSING = ("naive_forecast", "ma4_forecast", "weeks_of_cover")


def _with_reason(df: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Add ``reason``: the first required column that is NULL or key that is not in ``dims``; NULL for sound rows."""
    missing = [F.when(F.col(c).isNull(), F.lit(f"missing {c}")) for c in df.columns if c not in MAY_BE_MISSING]
    columns = df.columns
    unknown = []
    for key, dim in dims.items():
        df = df.join(dim.select(key, F.lit(True).alias(f"known_{key}")), key, "left")
        unknown.append(F.when(F.col(f"known_{key}").isNull(), F.lit(f"unknown {key}")))
    return df.select(*columns, F.coalesce(*missing, *unknown).alias("reason"))


def star_rows(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The six star tables with a ``reason`` for each row that must stay out.

    A dimension row needs all its columns. Rows of the other tables also need
    their keys in the rows that the dimensions keep."""
    checked: dict[str, DataFrame] = {}
    for name in STAR_TABLES:
        dims = {}
        if not name.startswith("dim_"):
            keys = {"sku_id": "dim_equipment", "location_id": "dim_location"}
            dims = {k: checked[dim].where("reason IS NULL") for k, dim in keys.items()}
        checked[name] = stage(_with_reason(tables[name], dims), f"checked_{name}")
    return checked


def star_schema_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh of the star schema; rows that break it go to a quarantine table with their reason.

    Everything is written as new versions first, dimensions before the tables
    that refer to them. Then all are published in one step, so a failing source
    job or write leaves all tables as they were."""
    i = Inputs(spark, source_dir)
    staged = {table: spark.read.parquet(path) for table, (path, _) in clean_tables(i).items()}
    _, _, preds = _forest_run(spark, source_dir)
    recs = inventory_policy_run(spark, source_dir)
    first = inv.RECOMMENDATION_COLUMNS.index("avg_weekly_forecast_demand")
    checked = star_rows(
        {
            **staged,
            "forecast_results": preds.drop("units_requested"),
            "inventory_recommendations": recs.select("sku_id", "location_id", *inv.RECOMMENDATION_COLUMNS[first:]),
        }
    )
    rejected = [
        df.where("reason IS NOT NULL").select(F.lit(name).alias("table_name"), "reason", F.to_json(F.struct(*df.drop("reason").columns)).alias("row"))
        for name, df in checked.items()
    ]
    loaded = {f"star/{name}": df.where("reason IS NULL").drop("reason") for name, df in checked.items()}
    loaded["star/quarantine"] = reduce(DataFrame.unionByName, rejected)
    publish(spark, source_dir, {name: write_version(df, source_dir, name) for name, df in loaded.items()})
    counts = [
        df.agg(F.count_if(F.col("reason").isNull()).alias("row_count"), F.count("reason").alias("rejected_count")).select(
            F.lit(name).alias("table_name"), "row_count", "rejected_count"
        )
        for name, df in checked.items()
    ]
    return reduce(DataFrame.unionByName, counts)


# ---------------------------------------------------------------- whole pipeline


def end_to_end_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run every stage in order and report each one: validate, clean, build the
    panel, forecast, evaluate, set policy, load the star and export dashboards.

    A stage that refuses its input is reported with its reason, also when a
    range rule inside a plan refused it; the other stages still run."""
    report: list[tuple[str, str, int, str]] = []

    def run(stage_name: str, job):
        try:
            df = job(spark, source_dir)
            report.append((stage_name, "ok", int(df.count()), ""))
        except (DataCheckError, SparkRuntimeException) as err:
            report.append((stage_name, "refused", 0, str(err)))

    run("validate", lambda s, d: replace(raw_quality_report(s, d), d, "raw_quality_report"))
    run("clean", clean_all_tables)
    run("panel", dense_weekly_panel)
    run("forecast", forecast_backtest)
    run("evaluate", error_by_category)
    run("policy", inventory_policy_run)
    run("star_load", star_schema_load)
    run("export", dashboard_export)
    return spark.createDataFrame(report, "stage string, status string, rows long, detail string")


# ---------------------------------------------------------------- streaming


def _stream_root(spark: SparkSession, source_dir: str) -> str:
    """Stream tables and checkpoints, per library version: a checkpoint holds
    operator state in the layout of the code that wrote it."""
    from stockwise import __version__

    return table_path(spark, source_dir, f"stream/v{__version__}")


def request_log_dedup_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    from stockwise.streaming.requests import land_request_log

    base = _stream_root(spark, source_dir)
    return land_request_log(spark, source_dir, f"{base}/request_log", f"{base}/_checkpoints/request_log")


def request_stream_weekly_units(spark: SparkSession, source_dir: str) -> DataFrame:
    from stockwise.streaming.requests import stream_weekly_units

    base = _stream_root(spark, source_dir)
    return stream_weekly_units(spark, source_dir, f"{base}/weekly_request_units", f"{base}/_checkpoints/weekly_request_units")


def demand_stream_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    from stockwise.streaming.demand import upsert_demand_stream

    base = _stream_root(spark, source_dir)
    return upsert_demand_stream(
        spark, source_dir, f"{base}/fact_demand_weekly", f"{base}/demand_quarantine", f"{base}/_checkpoints/demand"
    )
