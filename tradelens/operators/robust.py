"""Robust statistics: outlier-trimmed means and median-based anomaly scores.

Both keep every pass a grouped aggregate or a rank computation that splits big
groups across tasks (see ``distribution``), so a hot commodity or unit never
lands in a single task.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.values import is_value
from tradelens.operators.distribution import group_medians
from tradelens.operators.joins import null_safe_join
from tradelens.operators.revisions import dedupe_records
from tradelens.schema import TOTAL_CODE
from tradelens.storage import stored

# Scale that makes the median absolute deviation estimate a normal standard deviation.
MAD_SCALE = 1.4826
# Slices of values: so many for a factor of e, and so many parts when one is cut further.
STEPS, PARTS = 256, 256


def _trimmed(group: pd.DataFrame, k: float) -> tuple[list[tuple[float, float]], tuple[float, int, int, int]]:
    """Trim one group of slices (low, high, n, m, s).

    Returns the slices that a bound parts, and the result, which holds if there are none.
    A parted slice goes where its mean is, so that later rounds can be foreseen.
    """
    low, high, n, m, s = (group[c].to_numpy(np.float64) for c in ("low", "high", "n", "m", "s"))
    kept, parted, rounds = np.ones(len(n), bool), np.zeros(len(n), bool), 0
    while True:
        rounds += 1
        size = n[kept].sum()
        mean = (n[kept] * m[kept]).sum() / size
        spread = np.sqrt((n[kept] * (s[kept] ** 2 + (m[kept] - mean) ** 2)).sum() / size)
        if low[kept].min() == high[kept].max() or np.isnan(spread) or np.isnan(mean):
            break
        lo, hi = mean - k * spread, mean + k * spread
        parted |= kept & (((low < lo) & (high >= lo)) | ((low <= hi) & (high > hi)))
        stays = kept & (m >= lo) & (m <= hi)
        if (stays == kept).all() or not stays.any():
            break
        kept = stays
    return list(zip(low[parted], high[parted], strict=True)), (mean, int(size), int(n.sum() - size), rounds)


def iterative_trimmed_mean(df: DataFrame, keys: list[str], value: str, k: float = 3.0) -> DataFrame:
    """Mean per group after repeatedly removing values more than ``k`` population
    standard deviations from the mean, until a round removes nothing.

    Values are summed up in narrow slices, each with its count, mean and deviation, and
    all rounds of a group run over its slices.  Only slices that a bound parts are cut
    further, by another pass over the values, until every bound falls between slices.
    So the values are read a few times, however many rounds there are, and no task holds
    a group's values.
    """
    values = df.where(is_value(F.col(value))).select(*keys, F.col(value).alias("v"))
    # Equal steps of the logarithm; so a slice is a few thousandths of its values wide.
    values = stored(values.withColumn("step", F.round(F.signum("v") * F.log1p(F.abs("v")) * STEPS)), "values")
    moments = [F.min("v").alias("low"), F.max("v").alias("high"), F.count("*").alias("n"), F.avg("v").alias("m"), F.stddev_pop("v").alias("s")]
    slices = stored(values.groupBy(*keys, "step").agg(*moments), "slices")
    fields = [f"{c} {df.schema[c].dataType.simpleString()}" for c in keys]
    result = "trimmed_mean double, n_kept long, n_removed long, n_rounds int"

    def trim(group: pd.DataFrame) -> pd.DataFrame:
        parted, found = _trimmed(group, k)
        return group[keys].iloc[:1].assign(parted=[parted], **dict(zip(["trimmed_mean", "n_kept", "n_removed", "n_rounds"], found, strict=True)))

    schema = ", ".join([*fields, "parted array<struct<low: double, high: double>>", result])
    while True:
        trimmed = stored(slices.groupBy(*keys).applyInPandas(trim, schema), "trimmed_groups")
        parted = trimmed.select(*keys, F.explode("parted").alias("p")).select(*keys, "p.*")
        if parted.isEmpty():
            return trimmed.drop("parted")
        cut = null_safe_join(slices.select(*keys, "step", "low", "high"), parted, [*keys, "low", "high"])
        inside = null_safe_join(values, cut, [*keys, "step"]).where(F.col("v").between(F.col("low"), F.col("high")))
        part = F.floor((F.col("v") - F.col("low")) / (F.col("high") - F.col("low")) * PARTS)
        finer = inside.groupBy(*keys, "step", "low", part.alias("part")).agg(*[c.alias(f"new_{i}") for i, c in enumerate(moments)])
        finer = finer.select(*keys, "step", *[F.col(f"new_{i}").alias(c) for i, c in enumerate(["low", "high", "n", "m", "s"])])
        whole = null_safe_join(slices, cut.select(*keys, "step", "low", "high"), [*keys, "step", "low", "high"], "left_anti")
        slices = stored(whole.unionByName(finer), "slices")


def robust_value_anomalies(records: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Records whose value is more than ``threshold`` scaled MADs from the median
    of their commodity code and unit.

    The deduplicated (id, code, unit, value) records are checkpointed once, as
    both medians and the scoring read them.  The medians are stored, so that they are
    found once and joined by their true size.
    """
    keys = ["comm_code", "unit"]
    recs = (
        dedupe_records(
            records.where(~F.col("comm_code").eqNullSafe(F.lit(TOTAL_CODE)) & is_value(F.col("trade_usd"))),
            *keys,
            "trade_usd",
        )
        .checkpoint(eager=True)
    )
    medians = stored(group_medians(recs, keys, "trade_usd", "median_usd"), "medians")
    deviations = null_safe_join(recs, medians, keys).withColumn(
        "dev", F.abs(F.col("trade_usd") - F.col("median_usd"))
    )
    mads = stored(group_medians(deviations, keys, "dev", "mad_usd"), "deviation_medians")
    scored = null_safe_join(deviations, mads, keys).where(F.col("mad_usd") > 0).withColumn(
        "score", F.col("dev") / (F.lit(MAD_SCALE) * F.col("mad_usd"))
    )
    return scored.where(F.col("score") > threshold).select(
        "record_id", *keys, "trade_usd", "median_usd", "mad_usd", "score"
    )
