"""Tables are replaced together or not at all, and refused data reaches no analytic."""

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockwise.plans import jobs
from stockwise.sources.publish import publish, published, write_version
from stockwise.sources.raw import RAW_TABLES, raw_path
from stockwise.sources.tables import DataCheckError


def _publish_all(spark, tables):
    return publish(spark, "source", {name: write_version(df, "source", name) for name, df in tables.items()})


def test_a_failed_write_leaves_all_old_tables(spark, scratch):
    _publish_all(spark, {"a": spark.range(3), "b": spark.range(4)})
    broken = spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("disk full"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="disk full"):
        _publish_all(spark, {"a": spark.range(30), "b": broken})
    assert published(spark, "source", "a").count() == 3 and published(spark, "source", "b").count() == 4
    _publish_all(spark, {"b": spark.range(5)})
    assert published(spark, "source", "a").count() == 3 and published(spark, "source", "b").count() == 5


@pytest.fixture()
def refused(sf0001, tmp_path):
    """The raw tables with a negative production count in one early week."""
    for name in RAW_TABLES:
        table = pq.read_table(raw_path(sf0001, name))
        if name == "demand_weekly":
            first = pc.equal(table["line_no"], pc.min(table["line_no"]))
            counts = pc.if_else(first, pa.scalar(-1, pa.int64()), table["production_count"])
            table = table.set_column(table.schema.get_field_index("production_count"), "production_count", counts)
        pq.write_table(table, os.path.join(tmp_path, f"{name}.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("query", ["category_demand_rank", "recent_demand", "value_counts", "lowest_weeks_of_cover"])
def test_analytics_refuse_what_cleaning_refuses(spark, refused, query):
    with pytest.raises(DataCheckError, match="production_count"):
        getattr(jobs, query)(spark, refused).collect()


def test_no_clean_table_is_replaced_if_one_is_refused(spark, scratch, refused):
    with pytest.raises(DataCheckError):
        jobs.clean_all_tables(spark, refused)
    with pytest.raises(FileNotFoundError):
        published(spark, refused, "dim_equipment")
