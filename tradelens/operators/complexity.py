"""Country fitness and commodity complexity from who exports what.

A country is fit when it exports many commodities, above all ones that few able
countries manage; a commodity is complex when only fit countries export it.  Both
scores define each other and are found by repeated averaging over the links
between countries and the commodities they export more than their fair share of.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.values import is_finite_positive
from tradelens.schema import TOTAL_CODE
from tradelens.storage import stored

COUNTRY, COMMODITY = "country", "commodity"

# Rounds planned together before the scores are written.  Unscaled scores change by at most
# the number of links of a node each round, so this many stay far inside a double's range.
ROUNDS_PER_WRITE = 5

# Shares that are equal but were summed in another order may differ by this much.
ROUNDING = 1e-12


def export_sums(records: DataFrame) -> DataFrame:
    """Export value ``x`` of each country and code, from positive and finite values."""
    exported = (
        records.where(
            (F.col("flow") == F.lit("Export"))
            & F.col("country").isNotNull()
            & (F.col("comm_code") != F.lit(TOTAL_CODE))
            & is_finite_positive(F.col("trade_usd"))
        )
        .groupBy("country", "comm_code")
        .agg(F.sum("trade_usd").alias("x"))
    )
    return stored(exported, "exports_by_country_and_code")


def specialised_exports(exported: DataFrame) -> DataFrame:
    """(country, comm_code) pairs of ``export_sums`` whose share of the country's exports
    reaches the code's share of all exports."""
    of_country = exported.groupBy("country").agg(F.sum("x").alias("x_country"))
    of_code = exported.groupBy("comm_code").agg(F.sum("x").alias("x_code"))
    x_all = exported.agg(F.sum("x")).first()[0]
    share = exported.join(of_country, "country").join(of_code, "comm_code")
    reached = F.col("x") / F.col("x_country") >= F.col("x_code") / F.lit(x_all).cast("double") * F.lit(1 - ROUNDING)
    return share.where(reached).select("country", "comm_code")


def _scaled(scores: DataFrame) -> DataFrame:
    """Scores divided by the mean of their kind."""
    means = scores.groupBy("kind").agg(F.avg("score").alias("mean"))
    return scores.join(means, "kind").select("kind", "name", (F.col("score") / F.col("mean")).alias("score"))


def fitness_and_complexity(records: DataFrame, rounds: int = 20) -> DataFrame:
    """One row per exporting country and exported code: kind, name, n_links, score.

    Each round sets a country's score to the sum of its commodities' scores, and a
    commodity's to 1 / (sum of 1 / score over its countries), both from the scores before.
    Scaling all scores of a kind only scales what follows from them, so they are divided
    by their mean when they are written and not in each round.
    """
    links = specialised_exports(export_sums(records))
    edges = stored(
        links.select(F.lit(COUNTRY).alias("kind"), F.col("country").alias("name"), F.col("comm_code").alias("other")).union(
            links.select(F.lit(COMMODITY), "comm_code", "country")
        ),
        "specialisation_links",
    )
    nodes = stored(edges.groupBy("kind", "name").agg(F.count(F.lit(1)).alias("n_links")), "specialisation_nodes")
    scores = nodes.select("kind", "name", F.lit(1.0).alias("score"))
    of_country = F.col("kind") == F.lit(COUNTRY)
    for done in range(1, rounds + 1):
        sent = scores.select(
            F.when(of_country, F.lit(COMMODITY)).otherwise(F.lit(COUNTRY)).alias("kind"),
            F.col("name").alias("other"),
            F.when(of_country, 1 / F.col("score")).otherwise(F.col("score")).alias("part"),
        )
        total = F.sum("part")
        scores = (
            edges.join(sent, ["kind", "other"])
            .groupBy("kind", "name")
            .agg(total.alias("total"))
            .select("kind", "name", F.when(of_country, F.col("total")).otherwise(1 / F.col("total")).alias("score"))
        )
        if done % ROUNDS_PER_WRITE == 0 or done == rounds:
            scores = _scaled(stored(scores, "fitness_scores"))
    return nodes.join(scores, ["kind", "name"]).select("kind", "name", "n_links", "score")


def export_opportunities(records: DataFrame) -> DataFrame:
    """Codes that a country doesn't specialise in yet, by how close they are to what it does:
    country, comm_code, export_usd and density.

    Two codes are close if the same countries specialise in both: their number, divided by
    that of the more common code.  density is the share of a code's closeness to all others
    that falls on the country's own; pairs without any are left out.  Codes are compared
    through the countries they share, at most the classification's number of pairs.
    """
    exported = export_sums(records)
    links = stored(specialised_exports(exported), "specialised_exports")
    common = links.groupBy("comm_code").agg(F.count(F.lit(1)).alias("n"))
    other = links.select("country", F.col("comm_code").alias("other"))
    shared = links.join(other, "country").where("comm_code <> other").groupBy("comm_code", "other").agg(F.count(F.lit(1)).alias("both"))
    close = shared.join(common, "comm_code").join(common.select(F.col("comm_code").alias("other"), F.col("n").alias("n_other")), "other")
    close = stored(close.select("comm_code", "other", (F.col("both") / F.greatest("n", "n_other")).alias("closeness")), "code_closeness")
    whole = close.groupBy("comm_code").agg(F.sum("closeness").alias("whole"))
    own = close.join(other, "other").groupBy("country", "comm_code").agg(F.sum("closeness").alias("own"))
    return (
        own.join(links, ["country", "comm_code"], "left_anti")
        .join(whole, "comm_code")
        .join(exported, ["country", "comm_code"], "left")
        .select("country", "comm_code", F.coalesce("x", F.lit(0.0)).alias("export_usd"), (F.col("own") / F.col("whole")).alias("density"))
    )
