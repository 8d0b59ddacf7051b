"""Lenient number parsing against a plain Python statement of the rule."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tradelens.functions.text import parse_double, parse_int

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
INTEGER = re.compile(r"[+-]?[0-9]+")


def expected_double(text: str):
    t = text.strip(" ")
    if not DECIMAL.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def expected_int(text: str):
    t = text.strip(" ")
    if not INTEGER.fullmatch(t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


fields = st.one_of(
    st.from_regex(r"\A ?[+-]?[0-9]{0,12}(\.[0-9]{0,6})?([eE][+-]?[0-9]{1,4})? ?\Z"),
    st.sampled_from(["", " ", "NaN", "abc", "1.2345E+07", "Infinity", "-inf", "1e999", "0x10", "12d", "1,5", "n/a"]),
    st.text(alphabet="0123456789.eE+- ax", max_size=10),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(fields, min_size=1, max_size=40))
def test_parsing_follows_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", parse_double(F.col("t")).alias("d"), parse_int(F.col("t")).alias("i")).collect()
    for row in got:
        assert row["d"] == expected_double(row["t"]) or (
            row["d"] is not None and math.isclose(row["d"], expected_double(row["t"]), rel_tol=1e-15)
        ), row
        assert row["i"] == expected_int(row["t"]), row
