"""Builders for small delivered-line tables used by the tests."""

import datetime as dt

from tradelens.schema import FILE_HEADER, LINE_SCHEMA

BASE_TIME = dt.datetime(2020, 1, 1, 8, 0, 0)


def line_table(spark, files: dict[str, list[str]], hours_apart: int = 1):
    """A trade_lines-shaped DataFrame: each file gets its lines numbered from 1."""
    rows = []
    for i, (name, lines) in enumerate(files.items()):
        arrived = BASE_TIME + dt.timedelta(hours=i * hours_apart)
        rows += [(name, n + 1, text, arrived) for n, text in enumerate(lines)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def with_header(lines: list[str]) -> list[str]:
    return [FILE_HEADER, *lines]
