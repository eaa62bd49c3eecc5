"""Raw tables delivered as CSV give the same results as Parquet deliveries."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from stockwise.plans import jobs
from stockwise.sources.raw import RAW_TABLES, read_raw, read_raw_csv


@pytest.fixture(scope="module")
def csv_copy(spark, sf0001):
    out = tempfile.mkdtemp(prefix="stockwise-csv-")
    for name in RAW_TABLES:
        df = read_raw(spark, sf0001, name)
        df = df.select(*[F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes])
        (
            df.coalesce(1).write.option("header", True).option("nullValue", "NA").option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(os.path.join(out, f"{name}.csv"))
        )
    return out


def test_round_trip_of_every_raw_table(spark, sf0001, csv_copy):
    for name in RAW_TABLES:
        a, b = read_raw(spark, sf0001, name), read_raw(spark, csv_copy, name)
        assert a.schema == b.schema
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


@pytest.mark.parametrize("query", ["dashboard_inventory_risk", "top_skus_by_demand", "late_request_report"])
def test_queries_agree_across_formats(spark, sf0001, csv_copy, query):
    a, b = getattr(jobs, query)(spark, sf0001).collect(), getattr(jobs, query)(spark, csv_copy).collect()
    assert sorted(a, key=repr) == sorted(b, key=repr)


def test_null_tokens_and_bad_values(spark):
    path = tempfile.mkdtemp(prefix="stockwise-csv-") + "/stock_snapshot.csv"
    with open(path, "w") as fh:
        fh.write("sku_id,location_id,on_hand_qty,counted_at,line_no\nS1,L1,NA,2025-03-30T00:00:00Z,1\nS2,L1,None,2025-03-30T00:00:00Z,2\n")
    rows = read_raw_csv(spark, path, "stock_snapshot").collect()
    assert [r.on_hand_qty for r in rows] == [None, None]
    with open(path, "w") as fh:
        fh.write("sku_id,location_id,on_hand_qty,counted_at,line_no\nS1,L1,seven,2025-03-30T00:00:00Z,1\n")
    with pytest.raises(Exception, match="cannot parse"):
        read_raw_csv(spark, path, "stock_snapshot").collect()
