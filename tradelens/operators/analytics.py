"""Trade analytics over loaded records: balances, growth, rankings, shares,
rollups, concentration and specialisation indices.

Export figures leave out the all-commodities ``TOTAL`` rows, which repeat the
detail rows.  Values are the non-null, non-NaN ``trade_usd``; copies count.
Windows only ever run over already aggregated rows (years of a country,
countries of a year), so no window partition grows with the raw data.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.values import decimal_magnitude, is_finite_positive, is_positive, is_value, usd
from tradelens.operators.distribution import percent_rank_within
from tradelens.operators.joins import null_safe_join
from tradelens.operators.ranking import top_n_per_group
from tradelens.operators.revisions import dedupe_records
from tradelens.schema import FLOWS, TOTAL_CODE


def not_total() -> Column:
    """True unless the row is an all-commodities total (a null code is kept)."""
    return ~F.col("comm_code").eqNullSafe(F.lit(TOTAL_CODE))


def export_rows(records: DataFrame, flow: str = "Export") -> DataFrame:
    """Detail rows of one flow."""
    return records.where((F.col("flow") == F.lit(flow)) & not_total())


def export_value_by_country_year(records: DataFrame) -> DataFrame:
    """Export value per (country, year) with a known year; 0 when no row has a value."""
    return (
        export_rows(records)
        .where(F.col("year").isNotNull())
        .groupBy("country", "year")
        .agg(F.coalesce(F.sum(usd()), F.lit(0.0)).alias("export_usd"))
    )


def flow_value_pivot_by_country_year(records: DataFrame) -> DataFrame:
    """Value per country and year with one column per flow and the trade balance."""
    names = {"Export": "export_usd", "Import": "import_usd", "Re-Export": "reexport_usd", "Re-Import": "reimport_usd"}
    pivot = (
        records.where(not_total() & F.col("flow").isin(*FLOWS))
        .withColumn("v", usd())
        .groupBy("country", "year")
        .pivot("flow", list(FLOWS))
        .agg(F.sum("v"))
    )
    out = pivot.select("country", "year", *[F.coalesce(F.col(f"`{f}`"), F.lit(0.0)).alias(names[f]) for f in FLOWS])
    return out.withColumn("balance_usd", F.col("export_usd") - F.col("import_usd"))


def yoy_export_growth_by_country(records: DataFrame) -> DataFrame:
    """Export value per country and year with the previous year's value and the growth."""
    by_year = export_value_by_country_year(records)
    w = Window.partitionBy("country").orderBy("year")
    prev_year, prev_usd = F.lag("year").over(w), F.lag("export_usd").over(w)
    return by_year.select(
        "country",
        "year",
        "export_usd",
        F.when(prev_year == F.col("year") - 1, prev_usd).alias("prev_usd"),
    ).withColumn("growth", F.try_divide(F.col("export_usd") - F.col("prev_usd"), F.col("prev_usd")))


def top10_exporters_per_year(records: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` countries with the largest export value in each year, ranked from 1."""
    ranked = top_n_per_group(
        export_value_by_country_year(records), ["year"], [F.col("export_usd").desc(), F.col("country").asc_nulls_last()], n
    )
    return ranked.select("year", F.col("rank").cast("int"), "country", "export_usd")


def top5_commodities_by_value_per_country(records: DataFrame, n: int = 5) -> DataFrame:
    """Each country's ``n`` commodity codes with the largest export value over all years."""
    values = (
        export_rows(records)
        .where(F.col("comm_code").isNotNull())
        .groupBy("country", "comm_code")
        .agg(F.coalesce(F.sum(usd()), F.lit(0.0)).alias("export_usd"))
    )
    ranked = top_n_per_group(values, ["country"], [F.col("export_usd").desc(), F.col("comm_code").asc()], n)
    return ranked.select("country", F.col("rank").cast("int"), "comm_code", "export_usd")


def category_share_of_country_exports(records: DataFrame) -> DataFrame:
    """Each category's share of a country's yearly export value."""
    by_cat = (
        export_rows(records)
        .groupBy("country", "year", "category")
        .agg(F.coalesce(F.sum(usd()), F.lit(0.0)).alias("category_usd"))
    )
    total = F.sum("category_usd").over(Window.partitionBy("country", "year"))
    return by_cat.withColumn("share", F.try_divide(F.col("category_usd"), total))


def running_export_value_by_country(records: DataFrame) -> DataFrame:
    """Cumulative export value of each country, year by year."""
    w = Window.partitionBy("country").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return export_value_by_country_year(records).withColumn("cumulative_usd", F.sum("export_usd").over(w))


def value_stats_rollup_unit_year(records: DataFrame) -> DataFrame:
    """Row counts and value sums per (unit, year), per unit and overall."""
    v = usd()
    agg = records.rollup("unit", "year").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count(v).alias("n_values"),
        F.sum(v).alias("sum_usd"),
    )
    level = F.when(F.col("gid") == 0, "unit_year").when(F.col("gid") == 1, "unit").otherwise("all")
    return agg.select(level.alias("level"), "unit", "year", "n_rows", "n_values", "sum_usd")


def count_cube_year_flow(records: DataFrame) -> DataFrame:
    """Row counts for every combination of year and flow, with all subtotals."""
    agg = records.cube("year", "flow").agg(
        F.grouping("year").alias("gy"), F.grouping("flow").alias("gf"), F.count(F.lit(1)).alias("n_transactions")
    )
    return agg.select(
        (F.col("gy") == 0).alias("by_year"), (F.col("gf") == 0).alias("by_flow"), "year", "flow", "n_transactions"
    )


def distinct_commodities_by_country(records: DataFrame) -> DataFrame:
    """Number of different commodity codes per country and flow."""
    return (
        records.where(F.col("comm_code").isNotNull() & not_total())
        .groupBy("country", "flow")
        .agg(F.countDistinct("comm_code").alias("n_codes"))
    )


def export_concentration_by_commodity(records: DataFrame) -> DataFrame:
    """Herfindahl index of exporting countries per commodity code and year."""
    per_country = (
        export_rows(records)
        .where(F.col("comm_code").isNotNull() & F.col("year").isNotNull() & is_positive(F.col("trade_usd")))
        .groupBy("comm_code", "year", "country")
        .agg(F.sum("trade_usd").alias("x"))
    )
    return (
        per_country.groupBy("comm_code", "year")
        .agg(
            F.count(F.lit(1)).alias("n_countries"),
            F.sum("x").alias("total_usd"),
            F.sum(F.col("x") * F.col("x")).alias("sq"),
        )
        .select(
            "comm_code",
            "year",
            "n_countries",
            "total_usd",
            (F.col("sq") / (F.col("total_usd") * F.col("total_usd"))).alias("hhi"),
        )
    )


def revealed_comparative_advantage(records: DataFrame) -> DataFrame:
    """Balassa index of each country's export specialisation per category and year."""
    base = (
        export_rows(records)
        .where(F.col("year").isNotNull() & F.col("category").isNotNull() & is_positive(F.col("trade_usd")))
        .groupBy("country", "category", "year")
        .agg(F.sum("trade_usd").alias("export_usd"))
    )
    by_cy = base.groupBy("country", "year").agg(F.sum("export_usd").alias("x_cy"))
    by_ky = base.groupBy("category", "year").agg(F.sum("export_usd").alias("x_ky"))
    by_y = base.groupBy("year").agg(F.sum("export_usd").alias("x_y"))
    joined = null_safe_join(base, by_cy, ["country", "year"]).join(by_ky, ["category", "year"]).join(by_y, ["year"])
    rca = (F.col("export_usd") / F.col("x_cy")) / (F.col("x_ky") / F.col("x_y"))
    return joined.select("country", "category", "year", "export_usd", rca.alias("rca"))


def region_export_totals(records: DataFrame, areas: DataFrame) -> DataFrame:
    """Export value per region and year, through the country list."""
    countries = areas.where(~F.col("is_aggregate")).select("country", "region")
    matched = export_rows(records).join(countries, "country")
    return matched.groupBy("region", "year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("country").alias("n_countries"),
        F.coalesce(F.sum(usd()), F.lit(0.0)).alias("export_usd"),
    ).select("region", "year", "n_rows", "n_countries", "export_usd")


def country_commodity_year_span(records: DataFrame) -> DataFrame:
    """First and last year each country reported each code, with year and row counts."""
    return (
        records.where(F.col("year").isNotNull() & F.col("comm_code").isNotNull())
        .groupBy("country", "comm_code")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.countDistinct("year").alias("n_years"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def longest_export_streak(records: DataFrame) -> DataFrame:
    """Longest run of consecutive export years per country and code."""
    years = (
        export_rows(records)
        .where(F.col("year").isNotNull() & F.col("comm_code").isNotNull())
        .select("country", "comm_code", "year")
        .distinct()
    )
    w = Window.partitionBy("country", "comm_code").orderBy("year")
    runs = (
        years.withColumn("run", F.col("year") - F.row_number().over(w))
        .groupBy("country", "comm_code", "run")
        .agg(F.min("year").alias("start"), F.count(F.lit(1)).cast("int").alias("length"))
    )
    best = runs.groupBy("country", "comm_code").agg(
        F.min(F.struct((-F.col("length")).alias("neg"), F.col("start").alias("start"))).alias("best"),
        F.count(F.lit(1)).cast("int").alias("n_runs"),
    )
    return best.select(
        "country",
        "comm_code",
        F.col("best.start").alias("streak_start"),
        (-F.col("best.neg")).cast("int").alias("streak_years"),
        "n_runs",
    )


def value_weight_correlation_by_category(records: DataFrame) -> DataFrame:
    """Pearson correlation of value and net weight within each category."""
    pairs = records.where(is_value(F.col("trade_usd")) & is_value(F.col("weight_kg")))
    agg = pairs.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.corr("trade_usd", "weight_kg").alias("c"),
        F.var_pop("trade_usd").alias("vx"),
        F.var_pop("weight_kg").alias("vy"),
    )
    ok = (F.col("n_pairs") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    return agg.select("category", "n_pairs", F.when(ok, F.col("c")).alias("corr"))


def value_magnitude_histogram(records: DataFrame) -> DataFrame:
    """Rows per year, flow and decimal order of magnitude of the value; infinite values
    have none and don't count."""
    return (
        records.where(is_finite_positive(F.col("trade_usd")))
        .groupBy("year", "flow", decimal_magnitude(F.col("trade_usd")).alias("magnitude"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def unit_value_by_commodity_year(records: DataFrame) -> DataFrame:
    """Average value per unit of quantity per code, unit, year and flow."""
    rows = records.where(not_total() & is_value(F.col("trade_usd")) & is_positive(F.col("quantity")))
    agg = rows.groupBy("comm_code", "unit", "year", "flow").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("trade_usd").alias("total_usd"),
        F.sum("quantity").alias("total_quantity"),
    )
    return agg.withColumn("unit_value", F.col("total_usd") / F.col("total_quantity"))



def export_market_share_by_commodity(records: DataFrame) -> DataFrame:
    """Each exporting country's share of a commodity code's yearly exports, ranked."""
    per_country = (
        export_rows(records)
        .where(F.col("comm_code").isNotNull() & F.col("year").isNotNull() & is_positive(F.col("trade_usd")))
        .groupBy("comm_code", "year", "country")
        .agg(F.sum("trade_usd").alias("export_usd"))
    )
    market = Window.partitionBy("comm_code", "year")
    ranked = per_country.select(
        "comm_code",
        "year",
        "country",
        "export_usd",
        (F.col("export_usd") / F.sum("export_usd").over(market)).alias("share"),
        F.row_number().over(market.orderBy(F.col("export_usd").desc(), F.col("country").asc_nulls_last())).cast("int").alias("rank"),
    )
    return ranked


def unit_value_yoy_by_commodity(records: DataFrame) -> DataFrame:
    """Year-over-year change of the value per unit of quantity, per code, unit and flow."""
    uv = unit_value_by_commodity_year(records).where(F.col("year").isNotNull())
    w = Window.partitionBy("comm_code", "unit", "flow").orderBy("year")
    prev_year, prev_value = F.lag("year").over(w), F.lag("unit_value").over(w)
    return uv.select(
        "comm_code",
        "unit",
        "flow",
        "year",
        "unit_value",
        F.when(prev_year == F.col("year") - 1, prev_value).alias("prev_unit_value"),
    ).withColumn(
        "change", F.try_divide(F.col("unit_value") - F.col("prev_unit_value"), F.col("prev_unit_value"))
    )


def value_percentile_within_commodity_year(records: DataFrame) -> DataFrame:
    """Each record's percent rank among the records of its code, flow and year.

    The deduplicated records are checkpointed once, since the counts and the
    ranking both read them.
    """
    keys = ["comm_code", "flow", "year"]
    recs = (
        dedupe_records(records.where(is_value(F.col("trade_usd"))), *keys, "trade_usd")
        .checkpoint(eager=True)
    )
    ranked = percent_rank_within(recs, keys, "trade_usd")
    return ranked.select("record_id", *keys, "trade_usd", "n_group", "pct_rank")


def export_price_index(records: DataFrame) -> DataFrame:
    """Price change of each country's exports from the year before, apart from quantities.

    A good is a code in one unit; its price is value over quantity.  Goods exported in both
    years count: ``laspeyres`` weighs them by the earlier quantities, ``paasche`` by the
    later ones, and ``fisher`` is the geometric mean of both.
    """
    good = ["country", "comm_code", "unit"]
    sold = (
        records.where(
            (F.col("flow") == F.lit("Export"))
            & (F.col("comm_code") != F.lit(TOTAL_CODE))
            & F.col("year").isNotNull()
            & is_finite_positive(F.col("trade_usd"))
            & is_finite_positive(F.col("quantity"))
        )
        .groupBy(*good, "year")
        .agg(F.sum("quantity").alias("q"), F.sum("trade_usd").alias("usd"))
        .withColumn("p", F.try_divide("usd", "q"))
    )
    # A window holds one good of one country: a row per year.
    before = F.lag(F.struct("year", "p", "q")).over(Window.partitionBy(*good).orderBy("year"))
    matched = sold.withColumn("before", before).where(F.col("before.year") == F.col("year") - 1)
    p0, q0, p1, q1 = F.col("before.p"), F.col("before.q"), F.col("p"), F.col("q")
    return (
        matched.groupBy("country", "year")
        .agg(
            F.count(F.lit(1)).alias("n_goods"),
            F.try_divide(F.sum(p1 * q0), F.sum(p0 * q0)).alias("laspeyres"),
            F.try_divide(F.sum(p1 * q1), F.sum(p0 * q1)).alias("paasche"),
        )
        .withColumn("fisher", F.sqrt(F.col("laspeyres") * F.col("paasche")))
    )
