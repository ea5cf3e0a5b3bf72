"""CSV files: text and types survive a round trip, and bad records stop the job."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from holdwise.sources.tables import csv_scan, csv_sink, import_csv, result_sink

SCHEMA = T.StructType([T.StructField("k", T.LongType(), False), T.StructField("x", T.DoubleType()), T.StructField("t", T.StringType()),
                       T.StructField("n", T.IntegerType()), T.StructField("d", T.DateType()), T.StructField("at", T.TimestampNTZType())])
TEXTS = [" NA", "     35", "003", "ÁVILA, \"old\"", "two\nlines\r\n", "back\\slash\\", "\\\"", "'", "na", "x ", "\t", "a,b", "#", "\"", "1.0", " "]


def test_round_trip_keeps_text_and_types(spark, tmp_path):
    """Texts made up for the test; empty text and NA come back as null, as in the files the project receives."""
    day, time = dt.date(2016, 4, 28), dt.datetime(2016, 5, 1, 2, 3, 4, 567)
    rows = [(i, i / 3, t, i, day, time) for i, t in enumerate([*TEXTS, "", "NA", None])] + [(99, None, None, None, None, None)] * 2
    path = str(tmp_path / "delivery")
    csv_sink(spark.createDataFrame(rows, SCHEMA).repartition(4), path)
    expected = [(*r[:2], None if r[2] in ("", "NA") else r[2], *r[3:]) for r in rows]
    assert sorted(map(tuple, import_csv(spark, path, SCHEMA, "delivery").collect()), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("record", ["1,0.5,a,1,2016-04-28", "1,0.5,a,1,2016-04-28,,7", "1,half,a,1,,", "1,0.5,a,1.5,,", "1,0.5,a,1,28/04/2016,", "one,,,,,"])
def test_bad_records_stop_the_import(spark, tmp_path, record):
    (tmp_path / "bad.csv").write_text(f"k,x,t,n,d,at\n2,1.5,b,2,2016-03-28,\n{record}\n")
    with pytest.raises(Exception, match="MALFORMED|malformed|FAILED_READ|BAD|CANNOT"):
        import_csv(spark, str(tmp_path / "bad.csv"), SCHEMA, "delivery")


def test_other_headers_stop_the_import(spark, tmp_path):
    (tmp_path / "one.csv").write_text("x,k,t,n,d,at\n0.5,1,a,1,,\n")
    with pytest.raises(Exception, match="header"):
        csv_scan(spark, str(tmp_path), SCHEMA).collect()


def test_result_sink_writes_header_in_key_order(spark, tmp_path):
    df = spark.createDataFrame([(3, "a b c d e"), (1, "e d c b a")], "ncodpers long, changed string")
    path = str(tmp_path / "result")
    result_sink(df.repartition(1), path)
    parts = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    lines = open(os.path.join(path, parts[0])).read().splitlines()
    assert lines == ["ncodpers,changed", "1,e d c b a", "3,a b c d e"]


def test_large_tables_become_several_csv_files(spark, tmp_path):
    """One task reads a whole file, so a file must not grow with the table."""
    path = str(tmp_path / "many")
    rows = spark.range(100).selectExpr("id", "concat('made up\n', id) as text").coalesce(1)
    csv_sink(rows, path, records=30)
    assert sum(name.endswith(".csv") for name in os.listdir(path)) == 4
    assert sorted(csv_scan(spark, path, rows.schema).collect()) == sorted(rows.collect())
