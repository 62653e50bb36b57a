import datetime as dt
import re

from pyspark.sql import functions as F

from fundlake.functions.parse import packed_datetime, to_date_lenient, to_number
from fundlake.functions.text import first_non_blank, join_selected, json_field


def test_lenient_numbers_and_dates(spark):
    rows = [(" $1,234.50 ", "01/07/2024", 20240701, 13054599), ("(12.5)", "2024-07-01", 0, None),
            ("abc", "20240229", 20240229, 0), (None, "31/02/2024", None, 1)]
    df = spark.createDataFrame(rows, "n string, d string, pd long, pt long")
    got = df.select(to_number(F.col("n")).cast("double").alias("n"), to_date_lenient(F.col("d")).alias("d"),
                    packed_datetime(F.col("pd"), F.col("pt")).alias("ts")).collect()
    assert [r.n for r in got] == [1234.5, -12.5, None, None]
    assert [r.d for r in got] == [dt.date(2024, 7, 1), dt.date(2024, 7, 1), dt.date(2024, 2, 29), None]
    assert [r.ts for r in got] == [dt.datetime(2024, 7, 1, 13, 5, 45, 990000), None,
                                   dt.datetime(2024, 2, 29), None]


def test_text_helpers(spark):
    df = spark.createDataFrame([("  ", None, " b ", '{"a": {"b": 3}}'), (None, "x", "y", "not json")],
                               "p string, q string, r string, j string")
    got = df.select(first_non_blank(F.col("p"), F.col("q"), F.col("r")).alias("f"),
                    join_selected([F.col("p"), F.col("q"), F.col("r")]).alias("s"),
                    json_field(F.col("j"), "$.a.b").alias("v")).collect()
    assert [tuple(r) for r in got] == [("b", "b", "3"), ("x", "x, y", None)]
