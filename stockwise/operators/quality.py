"""Data-quality checks over the raw tables.

Checks read tables as delivered (no stripping, repeated lines included) and
only report; they never change rows or stop a run.  Each check is one or a
few aggregates, so every raw table is scanned a bounded number of times and
only small summaries are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockwise.config import (
    EQUIPMENT_CATEGORIES,
    OUTLIER_IQR_MULTIPLIER,
    PRODUCTION_SIZES,
    PRODUCTION_TYPES,
    SEASONS,
)
from stockwise.functions import is_monday, round_half_even, season_of, strip
from stockwise.operators.quantiles import exact_quantiles

# Key of each raw table, for duplicate checks.
RAW_KEYS = {
    "equipment_catalog": ("sku_id",),
    "rental_locations": ("location_id",),
    "production_calendar": ("location_id", "week_start_date"),
    "demand_weekly": ("sku_id", "location_id", "week_start_date"),
    "rental_requests": ("request_id",),
    "stock_snapshot": ("sku_id", "location_id"),
}


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    )


def table_profile(spark: SparkSession, tables: dict[str, DataFrame], schemas: dict[str, StructType]) -> DataFrame:
    """One row per column of each table: position, Spark type name, table shape.

    ``schemas`` are those of the delivered files, which may hold other columns than expected."""
    meta = [
        (name, f.name, i + 1, f.dataType.simpleString(), len(schema.fields))
        for name, schema in schemas.items()
        for i, f in enumerate(schema.fields)
    ]
    columns = F.broadcast(
        spark.createDataFrame(meta, "table_name string, column_name string, ordinal int, data_type string, column_count int")
    )
    counts = F.broadcast(table_row_counts(tables))
    return columns.join(counts, "table_name").select(
        "table_name", "column_name", "ordinal", "data_type", "row_count", "column_count"
    )


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """NULLs per column; only columns with at least one NULL are listed."""
    frames = []
    for name, df in tables.items():
        wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        long = wide.unpivot([], df.columns, "column_name", "null_count")
        frames.append(long.select(F.lit(name).alias("table_name"), "column_name", "null_count"))
    return union_all(frames).filter(F.col("null_count") > 0)


def conditional_null_check(demand: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rows with NULL production_type although production_count is not 0."""

    def one(name: str, df: DataFrame) -> DataFrame:
        bad = F.col("production_type").isNull() & (F.col("production_count") != 0)
        return df.agg(F.count_if(bad).alias("violations")).select(F.lit(name).alias("table_name"), "violations")

    return one("demand_weekly", demand).unionByName(one("production_calendar", calendar))


def duplicate_row_count(tables: dict[str, DataFrame]) -> DataFrame:
    """Surplus rows beyond the first, for whole rows and for the table key.

    Grouping treats NULL as equal to NULL. Equal rows have equal keys, so rows
    are told apart by their key and a hash of all columns; only these are
    shuffled, not the rows, and partial aggregation collapses copies before.
    """
    frames = []
    for name, df in tables.items():
        key = [F.col(c).alias(f"_{c}") for c in RAW_KEYS[name]]
        # Hashes skip NULLs, so the row says which columns are NULL.
        missing = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in df.columns])
        different = df.groupBy(*key, F.xxhash64(missing, *df.columns).alias("_row")).agg(F.count(F.lit(1)).alias("n"))
        by_key = different.groupBy(*[f"_{c}" for c in RAW_KEYS[name]]).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("different"))
        total = by_key.agg(F.sum("n").alias("n"), F.sum("different").alias("different"), F.count(F.lit(1)).alias("keys"))
        frames.append(
            total.select(
                F.lit(name).alias("table_name"),
                F.coalesce(F.col("n") - F.col("different"), F.lit(0)).alias("duplicate_rows"),
                F.coalesce(F.col("n") - F.col("keys"), F.lit(0)).alias("duplicate_keys"),
            )
        )
    return union_all(frames)


def duplicate_demand_keys(demand: DataFrame) -> DataFrame:
    key = list(RAW_KEYS["demand_weekly"])
    return demand.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)


def panel_completeness(demand: DataFrame, stock: DataFrame) -> DataFrame:
    """Actual rows against a complete panel (pairs x weeks) and snapshot (pairs)."""
    pairs = demand.select("sku_id", "location_id").distinct().agg(F.count(F.lit(1))).scalar()
    stock_rows = stock.agg(F.count(F.lit(1))).scalar()
    d = demand.agg(
        (F.count_distinct("week_start_date") * pairs).alias("expected_rows"),
        F.count(F.lit(1)).alias("actual_rows"),
    ).select(F.lit("demand_weekly").alias("table_name"), "expected_rows", "actual_rows")
    s = d.select(
        F.lit("stock_snapshot").alias("table_name"), pairs.alias("expected_rows"), stock_rows.alias("actual_rows")
    )
    return d.unionByName(s).withColumn("is_match", F.col("expected_rows") == F.col("actual_rows"))


def week_date_range_check(demand: DataFrame) -> DataFrame:
    w = F.col("week_start_date")
    return demand.agg(
        F.min(w).alias("first_week"),
        F.max(w).alias("last_week"),
        F.count_distinct(w).alias("distinct_weeks"),
        F.count_distinct(F.when(~is_monday(w), w)).alias("non_monday_dates"),
    )


def cardinality_check(equipment: DataFrame, locations: DataFrame, demand: DataFrame, stock: DataFrame) -> DataFrame:
    checks = [
        ("equipment_catalog", equipment, ("sku_id", "equipment_category")),
        ("rental_locations", locations, ("location_id",)),
        ("demand_weekly", demand, ("sku_id", "location_id")),
        ("stock_snapshot", stock, ("sku_id", "location_id")),
    ]
    frames = []
    for name, df, cols in checks:
        wide = df.agg(*[F.count_distinct(c).alias(c) for c in cols])
        frames.append(
            wide.unpivot([], list(cols), "column_name", "distinct_values").select(
                F.lit(name).alias("table_name"), "column_name", F.col("distinct_values").cast("long")
            )
        )
    return union_all(frames)


def season_consistency_check(demand: DataFrame) -> DataFrame:
    pairs = demand.select(
        season_of("week_start_date").alias("expected_season"), strip("season").alias("found_season")
    )
    differs = ~F.col("expected_season").eqNullSafe(F.col("found_season"))
    return pairs.filter(differs).groupBy("expected_season", "found_season").agg(F.count(F.lit(1)).alias("rows"))


def orphan_keys(demand: DataFrame, equipment: DataFrame, locations: DataFrame) -> DataFrame:
    """Distinct demand ids with no exactly equal id in their dimension."""
    skus = (
        demand.select(F.col("sku_id").alias("key_value")).distinct()
        .join(equipment.select(F.col("sku_id").alias("key_value")), "key_value", "left_anti")
        .select(F.lit("sku_id").alias("column_name"), "key_value")
    )
    locs = (
        demand.select(F.col("location_id").alias("key_value")).distinct()
        .join(locations.select(F.col("location_id").alias("key_value")), "key_value", "left_anti")
        .select(F.lit("location_id").alias("column_name"), "key_value")
    )
    return skus.unionByName(locs)


def orphan_row_counts(demand: DataFrame, equipment: DataFrame) -> DataFrame:
    """Demand rows per sku_id that matches no catalogue line.  Aggregated per
    SKU first, so the anti join sees one row per SKU, not one per line."""
    per_sku = demand.groupBy("sku_id").agg(F.count(F.lit(1)).alias("orphaned_rows"))
    return per_sku.join(equipment.select("sku_id"), "sku_id", "left_anti")


def pair_coverage(demand: DataFrame, stock: DataFrame) -> DataFrame:
    d = demand.select("sku_id", "location_id").distinct().withColumn("in_demand", F.lit(True))
    s = stock.select("sku_id", "location_id").distinct().withColumn("in_stock", F.lit(True))
    both = d.join(s, ["sku_id", "location_id"], "full_outer")
    return both.agg(
        F.count_if(F.col("in_stock") & F.col("in_demand").isNull()).alias("snapshot_only_pairs"),
        F.count_if(F.col("in_demand") & F.col("in_stock").isNull()).alias("demand_only_pairs"),
    )


def label_domain_check(equipment: DataFrame, demand: DataFrame) -> DataFrame:
    """Every observed label and whether it is allowed (exact match).  NULL is
    skipped for production type and size, listed as unexpected otherwise."""
    specs = [
        ("equipment_catalog", equipment, "equipment_category", EQUIPMENT_CATEGORIES, True),
        ("demand_weekly", demand, "production_type", PRODUCTION_TYPES, False),
        ("demand_weekly", demand, "production_size", PRODUCTION_SIZES, False),
        ("demand_weekly", demand, "season", SEASONS, True),
    ]
    frames = []
    for table, df, col, allowed, keep_null in specs:
        values = df.select(F.col(col).alias("value")).distinct()
        if not keep_null:
            values = values.filter(F.col("value").isNotNull())
        frames.append(
            values.select(
                F.lit(table).alias("table_name"),
                F.lit(col).alias("column_name"),
                "value",
                F.coalesce(F.col("value").isin(*allowed), F.lit(False)).alias("is_expected"),
            )
        )
    return union_all(frames)


def range_check(equipment: DataFrame, demand: DataFrame, stock: DataFrame) -> DataFrame:
    """Impossible values; NULL never counts as a violation."""
    e = equipment.agg(
        F.count_if(F.col("unit_cost") <= 0).alias("unit_cost <= 0"),
        F.count_if(F.col("lead_time_days") <= 0).alias("lead_time_days <= 0"),
    )
    d = demand.agg(
        F.count_if(F.col("units_requested") < 0).alias("units_requested < 0"),
        F.count_if(F.col("production_count") < 0).alias("production_count < 0"),
    )
    s = stock.agg(F.count_if(F.col("on_hand_qty") <= 0).alias("on_hand_qty <= 0"))
    frames = [df.unpivot([], df.columns, "rule_name", "violations") for df in (e, d, s)]
    return union_all(frames)


DESCRIBED_COLUMNS = (
    ("equipment_catalog", "unit_cost"),
    ("equipment_catalog", "lead_time_days"),
    ("equipment_catalog", "popularity_factor"),
    ("demand_weekly", "units_requested"),
    ("stock_snapshot", "on_hand_qty"),
)


def describe_numeric(tables: dict[str, DataFrame], columns=DESCRIBED_COLUMNS) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column,
    rounded to 2 places with halves to even.  Quartiles are exact and come
    from :func:`exact_quantiles`, which never gathers a column in one task."""
    frames = []
    for table, col in columns:
        x = F.col(col).cast("double")
        q25, q50, q75 = exact_quantiles(tables[table], col, [0.25, 0.5, 0.75])
        stats = tables[table].agg(
            F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
            F.min(x).alias("min"), F.max(x).alias("max"),
        )
        frames.append(
            stats.select(
                F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "n",
                *[round_half_even(F.col(c)).alias(c) for c in ("mean", "std", "min")],
                *[round_half_even(F.lit(v).cast("double")).alias(name) for name, v in (("q25", q25), ("q50", q50), ("q75", q75))],
                round_half_even(F.col("max")).alias("max"),
            )
        )
    return union_all(frames)


def demand_fence(demand: DataFrame, multiplier: float = OUTLIER_IQR_MULTIPLIER) -> DataFrame:
    """Quartiles and the extreme-outlier fence of units_requested, one row.

    Works from the value histogram (one row per distinct count), so the
    quantiles are exact without sorting the table."""
    hist = demand.groupBy("units_requested").agg(F.count(F.lit(1)).alias("freq")).filter(F.col("units_requested").isNotNull())
    u = F.col("units_requested").cast("double")
    stats = hist.agg(
        F.percentile(u, F.lit(0.25), F.col("freq")).alias("q1"),
        F.percentile(u, F.lit(0.75), F.col("freq")).alias("q3"),
    )
    return stats.select(
        "q1", "q3", (F.col("q3") - F.col("q1")).alias("iqr"),
        (F.col("q3") + F.lit(multiplier) * (F.col("q3") - F.col("q1"))).alias("upper_fence"),
    )


def iqr_outlier_summary(demand: DataFrame, multiplier: float = OUTLIER_IQR_MULTIPLIER) -> DataFrame:
    """Quartiles, IQR, upper fence and the rows strictly above it, one row.
    The fence enters the count as a scalar subquery over the histogram."""
    hist = demand.groupBy("units_requested").agg(F.count(F.lit(1)).alias("freq"))
    fence = demand_fence(demand, multiplier)
    upper = fence.select("upper_fence").scalar()
    counts = hist.agg(
        F.sum(F.when(F.col("units_requested") > upper, F.col("freq")).otherwise(0)).cast("long").alias("rows_above"),
        F.sum("freq").alias("rows"),
    )
    return counts.select(
        fence.select("q1").scalar().alias("q1"),
        fence.select("q3").scalar().alias("q3"),
        fence.select("iqr").scalar().alias("iqr"),
        upper.alias("upper_fence"),
        "rows_above",
        (F.lit(100.0) * F.col("rows_above") / F.col("rows")).alias("pct_above"),
    )


def top_outliers(demand: DataFrame, equipment: DataFrame, fence: Column | float, n: int = 5) -> DataFrame:
    """The ``n`` largest demand rows above ``fence`` with catalogue context.
    The fence is a scalar, so the filter reaches the Parquet scan."""
    big = demand.filter(F.col("units_requested") > fence).select(
        "sku_id", "location_id", "week_start_date", "production_size", "units_requested"
    )
    cat = equipment.select("sku_id", "equipment_category", "popularity_factor")
    joined = big.join(cat, "sku_id")
    return joined.orderBy(
        F.desc("units_requested"), "sku_id", "location_id", "week_start_date", "equipment_category", "popularity_factor"
    ).limit(n).select(
        "sku_id", "location_id", "week_start_date", "equipment_category", "popularity_factor", "production_size", "units_requested"
    )


def value_counts(fact: DataFrame, columns=("production_type", "production_size", "season")) -> DataFrame:
    long = fact.select(*columns).unpivot([], list(columns), "column_name", "value")
    return long.filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
