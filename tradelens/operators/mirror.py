"""Mirror statistics: the same trade as its seller and its buyer report it, one value agreed
from both, and the groups of countries that depend on each other's markets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.values import is_finite_positive, is_value
from tradelens.operators.distribution import group_medians
from tradelens.operators.quality import canonical_countries
from tradelens.storage import stored


def mirror_trade_comparison(trades: DataFrame, areas: DataFrame) -> DataFrame:
    """Exports the seller reports against imports the buyer reports, per pair of
    countries, commodity code and year.

    ``gap_usd`` is imports less exports; a side without a report is null, and so is the
    gap.  Country names match whatever their case, padding or accent form; reports from
    or about unlisted names and aggregate areas are left out.
    """
    direction = F.lower(F.trim(F.col("flow")))
    usable = trades.where(
        direction.isin("export", "import")
        & F.col("year").isNotNull()
        & F.col("comm_code").isNotNull()
        & is_value(F.col("trade_usd"))
    )
    names = canonical_countries(usable.select(F.explode(F.array("reporter", "partner")).alias("country")), areas)
    reporters = names.select(F.col("country").alias("reporter"), F.col("canonical").alias("seller_or_buyer"))
    partners = names.select(F.col("country").alias("partner"), F.col("canonical").alias("other_side"))
    sold = direction == F.lit("export")
    sides = (
        usable.join(reporters, "reporter")
        .join(partners, "partner")
        .select(
            F.when(sold, F.col("seller_or_buyer")).otherwise(F.col("other_side")).alias("exporter"),
            F.when(sold, F.col("other_side")).otherwise(F.col("seller_or_buyer")).alias("importer"),
            "comm_code",
            "year",
            F.when(sold, F.col("trade_usd")).alias("exported"),
            F.when(~sold, F.col("trade_usd")).alias("imported"),
        )
    )
    return (
        sides.groupBy("exporter", "importer", "comm_code", "year")
        .agg(F.sum("exported").alias("export_usd"), F.sum("imported").alias("import_usd"))
        .withColumn("gap_usd", F.col("import_usd") - F.col("export_usd"))
    )


def reconciled_trade(compared: DataFrame) -> DataFrame:
    """One value per exporter, importer, code and year from the rows of ``mirror_trade_comparison``.

    Imports are brought to the level of exports by the median ratio of both, since they
    include freight.  Where both sides report, each counts the more the less the other
    country's reports agree with its partners' on the whole.  Values that aren't positive
    and finite count as missing, and trade of a country with itself is left out.
    """
    side = lambda c: F.when(is_finite_positive(F.col(c)), F.col(c))
    sides = compared.where("exporter <> importer").select("exporter", "importer", "comm_code", "year", side("export_usd").alias("e"), side("import_usd").alias("m"))
    sides = stored(sides.where("e is not null or m is not null"), "trade_sides")
    ratios = sides.select(F.lit(1).alias("all"), (F.col("m") / F.col("e")).alias("ratio"))
    freight = group_medians(ratios, ["all"], "ratio").first()
    level = sides.withColumn("m", F.col("m") / F.lit(freight["median"] if freight else 1.0))
    gaps = level.where("e is not null and m is not null").select(
        F.explode(F.array("exporter", "importer")).alias("country"), F.abs(F.log(F.col("m") / F.col("e"))).alias("gap")
    )
    errors = stored(gaps.groupBy("country").agg(F.avg("gap").alias("error")), "reporting_errors")
    by_exporter = errors.select(F.col("country").alias("exporter"), F.col("error").alias("exporter_error"))
    by_importer = errors.select(F.col("country").alias("importer"), F.col("error").alias("importer_error"))
    mine, other = F.col("exporter_error"), F.col("importer_error")
    agreed = F.when(mine + other > 0, (other * F.col("e") + mine * F.col("m")) / (mine + other)).otherwise((F.col("e") + F.col("m")) / 2)
    both = F.col("e").isNotNull() & F.col("m").isNotNull()
    return (
        level.join(by_exporter, "exporter", "left")
        .join(by_importer, "importer", "left")
        .select(
            "exporter",
            "importer",
            "comm_code",
            "year",
            F.when(both, "both").when(F.col("e").isNotNull(), "export").otherwise("import").alias("sides"),
            F.when(both, agreed).otherwise(F.coalesce("e", "m")).alias("value_usd"),
        )
    )


def trade_blocs(trade: DataFrame) -> DataFrame:
    """The trading hub that each country's exports depend on, per year: year, country,
    main_partner, hub and n_steps.

    ``trade`` holds exporter, importer, year and value_usd.  A country depends on the partner
    that takes most of its exports if that one imports more than itself, and through it on
    the partner's hub; countries that depend on no other are hubs.  Imports rise with every
    step, so no chain is a circle.  Each round doubles the length of the chains followed,
    which takes few rounds however long they are.
    """
    flows = stored(trade.groupBy("year", "exporter", "importer").agg(F.sum("value_usd").alias("usd")), "yearly_trade")
    imports = flows.groupBy("year", F.col("importer").alias("country")).agg(F.sum("usd").alias("imports"))
    best = F.min(F.struct((-F.col("usd")).alias("least"), "importer")).alias("best")
    exports = flows.groupBy("year", F.col("exporter").alias("country")).agg(best).select("year", "country", F.col("best.importer").alias("main_partner"))
    countries = imports.join(exports, ["year", "country"], "full")
    partners = imports.select("year", F.col("country").alias("main_partner"), F.col("imports").alias("partner_imports"))
    depends = F.coalesce(F.col("partner_imports"), F.lit(0.0)) > F.coalesce(F.col("imports"), F.lit(0.0))
    chains = countries.join(partners, ["year", "main_partner"], "left").select(
        "year", "country", "main_partner", F.when(depends, F.col("main_partner")).otherwise(F.col("country")).alias("hub"), depends.cast("int").alias("n_steps")
    )
    chains = stored(chains, "trade_chains")
    while True:
        ahead = chains.where("n_steps > 0").select("year", F.col("country").alias("hub"), F.col("hub").alias("next_hub"), F.col("n_steps").alias("more"))
        further = chains.join(ahead, ["year", "hub"], "left")
        if further.where("more is not null").isEmpty():
            return chains
        chains = stored(
            further.select("year", "country", "main_partner", F.coalesce("next_hub", "hub").alias("hub"), (F.col("n_steps") + F.coalesce("more", F.lit(0))).alias("n_steps")),
            "trade_chains",
        )
