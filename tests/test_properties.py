"""Properties: stripping matches its character set, cleaning is idempotent,
and results do not depend on partitioning or row order."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockwise.functions import strip
from stockwise.functions.text import UNICODE_SPACE_CHARS
from stockwise.operators.cleaning import clean_demand
from stockwise.plans import jobs
from stockwise.sources.raw import read_raw

texts = st.text(alphabet=st.sampled_from(list(UNICODE_SPACE_CHARS) + list("ab ć​-")), max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=20))
def test_strip_equals_python_strip_over_the_same_set(spark, values):
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "s string").select(strip("s")).collect()]
    assert got == [v.strip(UNICODE_SPACE_CHARS) for v in values]


def test_cleaning_demand_twice_changes_nothing(spark, sf0001):
    once = clean_demand(read_raw(spark, sf0001, "demand_weekly"))
    again = clean_demand(once.withColumn("line_no", F.lit(1).cast("long")).withColumn("loaded_at", F.current_timestamp()))
    assert once.exceptAll(again).count() == 0 and again.exceptAll(once).count() == 0


@pytest.mark.parametrize("query", ["top_skus_by_demand", "error_by_category", "category_production_pivot", "late_request_report"])
def test_results_do_not_depend_on_partitioning(spark, sf0001, scratch, query):
    first = sorted(getattr(jobs, query)(spark, sf0001).collect(), key=repr)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        second = sorted(getattr(jobs, query)(spark, sf0001).collect(), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(first) == len(second)
    for a, b in zip(first, second):
        for x, y in zip(a, b):
            assert x == (pytest.approx(y, rel=1e-12) if isinstance(y, float) else y)
