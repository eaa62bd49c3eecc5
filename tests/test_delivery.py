"""CSV deliveries are loaded whole and unchanged, or not at all."""

import datetime as dt

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from stockwise.sources.delivery import column_counts, load_delivery, read_delivered
from stockwise.sources.publish import published

SCHEMA = StructType([StructField("id", LongType()), StructField("note", StringType()), StructField("at", TimestampType())])


def _deliver(folder, text, name="notes.csv"):
    (folder / name).write_bytes(text.encode())
    return str(folder)


def test_values_survive(spark, tmp_path):
    # Made-up lines with every kind of value that CSV readers like to change.
    text = (
        'id,note,at\n1,,2024-01-02T03:04:05.123456Z\n2,"",\n3,"  padded\t",2024-01-02T03:04:05.000001+02:00\n4,"a ""b"", c\r\nd\\",\n'
        "5, plain ,\n6,日本 ,\n6,日本 ,\n7,NULL,\n8,\"\n\",\n9,\"\"\"\",\n"
    )
    rows = read_delivered(spark, _deliver(tmp_path, text) + "/notes.csv", SCHEMA).selectExpr("id", "note", "unix_micros(at) AS at").collect()
    at = int(dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert [tuple(r) for r in rows] == [
        (1, None, at + 123456), (2, "", None), (3, "  padded\t", at - 7_200_000_000 + 1), (4, 'a "b", c\r\nd\\', None),
        (5, " plain ", None), (6, "日本 ", None), (6, "日本 ", None), (7, "NULL", None), (8, "\n", None), (9, '"', None),
    ]


@pytest.mark.parametrize("bad", ["id,note,at\nx,a,\n", "id,note,at\n1,a\n", "id,note,at\n1,a,,4\n", "id,at,note\n1,,a\n", "id,note,at\n1,a,yesterday\n"])
def test_a_malformed_line_replaces_nothing(spark, scratch, tmp_path, bad):
    schemas = {"notes": SCHEMA, "more": SCHEMA}
    good = "id,note,at\n1,a,\n"
    _deliver(tmp_path, good)
    load_delivery(spark, _deliver(tmp_path, good, "more.csv"), "source", schemas)
    _deliver(tmp_path, "id,note,at\n1,a,\n2,b,\n")
    with pytest.raises(Exception):
        load_delivery(spark, _deliver(tmp_path, bad, "more.csv"), "source", schemas)
    assert published(spark, "source", "raw/notes").count() == 1 and published(spark, "source", "raw/more").count() == 1


def test_column_counts(spark):
    table = spark.createDataFrame([(1, "a"), (1, "A"), (2, None), (2, "a ")], "id long, note string")
    assert {tuple(r) for r in column_counts("t", table).collect()} == {("t", "id", 4, 0, 2), ("t", "note", 4, 1, 3)}
