"""Projection and exact-match filters over trade rows.

Every comparison is exact: case, spaces, quotes and Unicode form all matter, and
a null never matches.  Omitted arguments apply no filter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.values import usd

# The seven fields the standard reports use.
REPORT_FIELDS = ("country", "year", "commodity", "flow", "trade_usd", "unit", "category")


def project_trade_fields(trades: DataFrame) -> DataFrame:
    """The seven report fields, with a NaN trade value turned into null."""
    return trades.select(
        "country", "year", "commodity", "flow", usd().alias("trade_usd"), "unit", "category"
    )


def filter_trades(
    trades: DataFrame,
    country: str | None = None,
    flow: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Rows matching every given value exactly."""
    cond = F.lit(True)
    if country is not None:
        cond = cond & (F.col("country") == F.lit(country))
    if flow is not None:
        cond = cond & (F.col("flow") == F.lit(flow))
    if year is not None:
        cond = cond & (F.col("year") == F.lit(year))
    return trades.where(cond)
