"""Golden edge strings for the text parsers, under ANSI mode on and off."""

import pytest
from pyspark.sql import functions as F

from tallyline.functions.parsing import hms_to_seconds, percent_to_double, to_int

COUNTS = [
    ("10", 10), (" 12 ", 12), ("12.7", 12), ("7.", 7), ("1,234", None), ("", None), ("abc", None), (None, None),
    ("-3", -3), ("2147483648", None), ("2147483647", 2147483647), ("1e3", None), ("+5", 5), ("１２", None),
    ("\t8\r\n", 8), (".5", None), ("n/a", None), ("#VALUE!", None), ("9" * 1200, None),
]

DURATIONS = [
    ("0:00:17", 17), ("0:02:45", 165), ("26:00:00", 93600), ("0:99:99", 6039), ("2:45", None), ("", None),
    ("abc", None), (None, None), ("-0:00:05", 5), ("0:00:17.5", 17), ("1:0:02:45", 3602), ("0:00: 7", 7),
    ("00:00:00", 0), ("::", None), ("596523:14:07", 2147483647), ("596523:14:08", None), ("-1:00:00", -3600),
]

PERCENTS = [
    ("94.01%", 94.01), ("94.01", 94.01), ("94.01 %", 94.01), ("94,01%", None), ("", None), ("n/a", None),
    (None, None), ("100%", 100.0), ("-5%", -5.0), ("%", None), ("12%3", 123.0), ("1e2%", 100.0),
    ("#DIV/0!", None), ("0.00%", 0.0), ("5.%", 5.0), ("12d", None), (" +7.5 % ", 7.5),
]


def _run(spark, fn, cases, out_type):
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(cases)], "i int, s string")
    got = dict(df.select("i", fn(F.col("s")).alias("v")).collect())
    return {cases[i][0]: v for i, v in got.items()}


@pytest.mark.parametrize("fn,cases", [(to_int, COUNTS), (hms_to_seconds, DURATIONS), (percent_to_double, PERCENTS)],
                         ids=["count", "duration", "percent"])
def test_golden_strings(spark, ansi, fn, cases):
    got = _run(spark, fn, cases, None)
    for text, want in cases:
        assert got[text] == want, (text, got[text], want)
