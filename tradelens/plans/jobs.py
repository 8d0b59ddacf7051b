"""Runnable jobs: each reads the tables it needs from a folder and returns its result.

A job is ``job(spark, tables_dir, **parameters) -> DataFrame``.  Jobs that write
files put them below the session's shared checkpoint folder (see
``tradelens.storage``) and return what they read back.
"""

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators import (
    aggregates,
    analytics,
    approx,
    code_repair,
    complexity,
    dependencies,
    filters,
    hierarchy,
    mirror,
    models,
    price_levels,
    quality,
    ranking,
    revisions,
    robust,
)
from tradelens.plans import code_arrivals, loads, reports
from tradelens.schema import TRADE_COLUMNS
from tradelens.sources import lines as line_source
from tradelens.sources import tables, writers
from tradelens.storage import job_folder


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.trade_records(spark, tables_dir)


# --- the seven questions over loaded records -------------------------------------------


def project_trade_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven report fields of every loaded row."""
    return filters.project_trade_fields(_records(spark, tables_dir))


def filter_country(spark: SparkSession, tables_dir: str, country: str = "Brazil") -> DataFrame:
    """Report fields of one country's rows, by exact name."""
    return filters.project_trade_fields(filters.filter_trades(_records(spark, tables_dir), country=country))


def filter_flow(spark: SparkSession, tables_dir: str, flow: str = "Export") -> DataFrame:
    """Report fields of one flow's rows, by exact name."""
    return filters.project_trade_fields(filters.filter_trades(_records(spark, tables_dir), flow=flow))


def filter_country_flow(
    spark: SparkSession, tables_dir: str, country: str = "Brazil", flow: str = "Export"
) -> DataFrame:
    """Report fields of rows matching one country and one flow."""
    return filters.project_trade_fields(
        filters.filter_trades(_records(spark, tables_dir), country=country, flow=flow)
    )


def filter_year(spark: SparkSession, tables_dir: str, year: int = 2016) -> DataFrame:
    """Report fields of one year's rows."""
    return filters.project_trade_fields(filters.filter_trades(_records(spark, tables_dir), year=year))


def count_for_country(spark: SparkSession, tables_dir: str, country: str = "Brazil") -> DataFrame:
    """Q1: number of rows of one country."""
    return aggregates.count_for_country(_records(spark, tables_dir), country)


def count_by_year_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Q2: number of rows per year and flow."""
    return aggregates.count_by_year_flow(_records(spark, tables_dir))


def avg_value_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Q3: mean value per year."""
    return aggregates.avg_value_by_year(_records(spark, tables_dir))


def avg_value_by_unit_year_category(
    spark: SparkSession, tables_dir: str, country: str = "Brazil", flow: str = "Export"
) -> DataFrame:
    """Q4: mean value per unit, year and category for one country and flow."""
    return aggregates.avg_value_by_unit_year_category(_records(spark, tables_dir), country, flow)


def value_stats_by_unit_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Q5: largest, smallest and mean single value per unit and year."""
    return aggregates.value_stats_by_unit_year(_records(spark, tables_dir))


def value_stats_as_coded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Q5 in its legacy form, with extremes over per-split partial sums."""
    return aggregates.value_stats_as_coded(_records(spark, tables_dir))


def avg_value_by_country(spark: SparkSession, tables_dir: str, flow: str = "Export") -> DataFrame:
    """Q6 first stage: mean value per country within a flow."""
    return aggregates.avg_value_by_country(_records(spark, tables_dir), flow)


def count_by_flow_commodity(spark: SparkSession, tables_dir: str, year: int = 2016) -> DataFrame:
    """Q7 first stage: rows per flow and commodity description within a year."""
    return aggregates.count_by_flow_commodity(_records(spark, tables_dir), year)


def top_country_by_avg_value(spark: SparkSession, tables_dir: str, flow: str = "Export") -> DataFrame:
    """Q6: the one country with the highest mean value in a flow."""
    return ranking.top_country_by_avg_value(_records(spark, tables_dir), flow)


def top_country_by_avg_value_per_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Q6 for every flow at once."""
    return ranking.top_country_by_avg_value_per_flow(_records(spark, tables_dir))


def top_commodity_by_count(spark: SparkSession, tables_dir: str, year: int = 2016) -> DataFrame:
    """Q7 as coded: per flow, the commodity with most rows."""
    return ranking.top_commodity_by_count(_records(spark, tables_dir), year)


def top_commodity_by_quantity(spark: SparkSession, tables_dir: str, year: int = 2016) -> DataFrame:
    """Q7 as stated: per flow, the commodity with the largest summed quantity."""
    return ranking.top_commodity_by_quantity(_records(spark, tables_dir), year)


def top_commodity_by_quantity_per_unit(
    spark: SparkSession, tables_dir: str, year: int = 2016
) -> DataFrame:
    """Q7 by quantity within each unit, so units are never mixed."""
    return ranking.top_commodity_by_quantity_per_unit(_records(spark, tables_dir), year)


# --- delivered lines ----------------------------------------------------------------


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_source.parse_lines(tables.trade_lines(spark, tables_dir))


def run_id() -> str:
    """A run label that sorts in start order."""
    return f"r{time.time_ns():020d}{uuid.uuid4().hex[:8]}"


def scan_trades_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered lines parsed into typed trade rows, leniently."""
    return _parsed(spark, tables_dir)


def drop_header_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered line except header lines."""
    return line_source.drop_header_lines(tables.trade_lines(spark, tables_dir)).select(
        "file_name", "line_no", "line"
    )


def bad_line_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines per file and reason."""
    return line_source.bad_line_summary(tables.trade_lines(spark, tables_dir))


def file_delivery_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: arrival, header, good and rejected lines, countries reported."""
    return line_source.file_delivery_summary(tables.trade_lines(spark, tables_dir))


def out_of_order_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered files that arrived after a file with a later name, and by how much."""
    return quality.out_of_order_files(tables.trade_lines(spark, tables_dir))


def load_trade_lines(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Load good delivered lines into a typed table, quarantining the rest; return the table."""
    target_dir = target_dir or job_folder(spark, "load_trade_lines")
    loads.load_lines(tables.trade_lines(spark, tables_dir), target_dir)
    return loads.read_loaded(spark, target_dir)


def incremental_file_load(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Load the delivered files no earlier run into ``target_dir`` has loaded; return the table."""
    target_dir = target_dir or job_folder(spark, "incremental_file_load")
    loads.load_new_files(spark, tables.trade_lines(spark, tables_dir), target_dir, run_id())
    return loads.read_committed(spark, target_dir)


def refresh_year_flow_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge the counts of not yet counted delivered files into the stored (year, flow) report."""
    state_dir = state_dir or job_folder(spark, "refresh_year_flow_counts")
    loads.refresh_year_flow_counts(spark, tables.trade_lines(spark, tables_dir), state_dir, run_id())
    return loads.read_year_flow_report(spark, state_dir)


def export_semicolon_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write loaded records as delivered-format files and read them back as the reports do."""
    out_dir = out_dir or job_folder(spark, "export_semicolon_files")
    writers.write_semicolon_files(_records(spark, tables_dir), out_dir)
    written = line_source.read_text_lines(spark, [out_dir])
    return line_source.parse_lines(written, keep=()).select(*TRADE_COLUMNS)


def write_report_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the year-and-flow counts as report lines and read the lines back."""
    out_dir = out_dir or job_folder(spark, "write_report_text")
    report = aggregates.count_by_year_flow(_records(spark, tables_dir))
    writers.write_report(report, out_dir, writers.REPORT_LAYOUTS["Q2"], ["year", "flow"])
    return writers.read_report(spark, out_dir)


# --- the standard reports over delivered lines -----------------------------------------


def _report(spark: SparkSession, label: str, result: DataFrame, out_dir: str | None) -> DataFrame:
    out_dir = out_dir or job_folder(spark, f"report_{label}")
    result = result.checkpoint(eager=True)
    reports.write_one_report(result, label, out_dir)
    return result


def brazil_transactions_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Q1 report: delivered transactions involving Brazil."""
    return _report(spark, "Q1", aggregates.count_for_country(_parsed(spark, tables_dir)), out_dir)


def year_flow_transactions_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Q2 report: delivered transactions per year and flow."""
    return _report(spark, "Q2", aggregates.count_by_year_flow(_parsed(spark, tables_dir)), out_dir)


def yearly_mean_value_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Q3 report: mean value per year."""
    return _report(spark, "Q3", aggregates.avg_value_by_year(_parsed(spark, tables_dir)), out_dir)


def brazil_export_mean_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Q4 report: Brazil's mean export value per unit, year and category."""
    result = aggregates.avg_value_by_unit_year_category(_parsed(spark, tables_dir))
    return _report(spark, "Q4", result, out_dir)


def unit_year_value_extremes_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Q5 report: largest, smallest and mean single value per unit and year."""
    return _report(spark, "Q5", aggregates.value_stats_by_unit_year(_parsed(spark, tables_dir)), out_dir)


def top_export_country_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Q6 report: the country with the highest mean export value."""
    return _report(spark, "Q6", ranking.top_country_by_avg_value(_parsed(spark, tables_dir)), out_dir)


def top_commodity_2016_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Q7 report: per flow, the commodity with most 2016 transactions."""
    return _report(spark, "Q7", ranking.top_commodity_by_count(_parsed(spark, tables_dir)), out_dir)


def run_all_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refresh all seven reports from one read of the delivered lines."""
    out_dir = out_dir or job_folder(spark, "run_all_reports")
    return reports.run_all_reports(spark, _parsed(spark, tables_dir), out_dir)


# --- analytics over loaded records ---------------------------------------------------


def flow_value_pivot_by_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value per country and year by flow, with the export-minus-import balance."""
    return analytics.flow_value_pivot_by_country_year(_records(spark, tables_dir))


def yoy_export_growth_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year growth of each country's export value."""
    return analytics.yoy_export_growth_by_country(_records(spark, tables_dir))


def top10_exporters_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest exporters of each year."""
    return analytics.top10_exporters_per_year(_records(spark, tables_dir))


def top5_commodities_by_value_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's five largest export commodity codes."""
    return analytics.top5_commodities_by_value_per_country(_records(spark, tables_dir))


def category_share_of_country_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's share of a country's yearly exports."""
    return analytics.category_share_of_country_exports(_records(spark, tables_dir))


def running_export_value_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative export value of each country by year."""
    return analytics.running_export_value_by_country(_records(spark, tables_dir))


def value_stats_rollup_unit_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts and value sums per unit and year with subtotals."""
    return analytics.value_stats_rollup_unit_year(_records(spark, tables_dir))


def count_cube_year_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts over every combination of year and flow."""
    return analytics.count_cube_year_flow(_records(spark, tables_dir))


def distinct_commodities_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of different commodity codes per country and flow."""
    return analytics.distinct_commodities_by_country(_records(spark, tables_dir))


def export_concentration_by_commodity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Herfindahl concentration of exporters per code and year."""
    return analytics.export_concentration_by_commodity(_records(spark, tables_dir))


def revealed_comparative_advantage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balassa specialisation index per country, category and year."""
    return analytics.revealed_comparative_advantage(_records(spark, tables_dir))


def country_commodity_year_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last year of each country and code."""
    return analytics.country_commodity_year_span(_records(spark, tables_dir))


def longest_export_streak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest run of consecutive export years per country and code."""
    return analytics.longest_export_streak(_records(spark, tables_dir))


def value_weight_correlation_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of value and net weight per category."""
    return analytics.value_weight_correlation_by_category(_records(spark, tables_dir))


def value_magnitude_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per order of magnitude of the value, per year and flow."""
    return analytics.value_magnitude_histogram(_records(spark, tables_dir))


def unit_value_by_commodity_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value per unit of quantity per code, unit, year and flow."""
    return analytics.unit_value_by_commodity_year(_records(spark, tables_dir))


def region_export_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export value per region and year through the country list."""
    return analytics.region_export_totals(_records(spark, tables_dir), tables.country_areas(spark, tables_dir))


# --- corrections -------------------------------------------------------------------------


def _revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.trade_revisions(spark, tables_dir)


def dedupe_redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per loaded record id."""
    return revisions.dedupe_records(_records(spark, tables_dir))


def latest_revision_per_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The correction in force for each corrected record."""
    return revisions.latest_revision_per_record(_revisions(spark, tables_dir))


def _write_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def apply_trade_revisions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the records with their corrections merged in; return the stored table."""
    out_dir = out_dir or job_folder(spark, "apply_trade_revisions")
    corrected = revisions.apply_revisions(_records(spark, tables_dir), _revisions(spark, tables_dir))
    return _write_table(spark, corrected, out_dir)


def records_as_of_time(
    spark: SparkSession, tables_dir: str, as_of: str = "2015-01-01 00:00:00"
) -> DataFrame:
    """The corrected records as they stood at ``as_of``."""
    return revisions.records_as_of(_records(spark, tables_dir), _revisions(spark, tables_dir), as_of)


def record_value_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's value versions with validity intervals."""
    return revisions.record_value_history(_records(spark, tables_dir), _revisions(spark, tables_dir))


def orphan_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrections naming records that were never loaded."""
    return revisions.orphan_revisions(_records(spark, tables_dir), _revisions(spark, tables_dir))


# --- data quality ------------------------------------------------------------------------


def distinct_codes_by_arrival(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Estimated different codes per day of arrival and up to it; adds new files to stored sketches."""
    state_dir = state_dir or job_folder(spark, "distinct_codes_by_arrival")
    code_arrivals.add_code_sketches(spark, tables.inbox_lines(spark, tables_dir), state_dir, run_id())
    return code_arrivals.distinct_codes_by_arrival(spark, state_dir)


def unit_value_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years in which a code's value per unit moves to another level and stays there."""
    return price_levels.unit_value_breaks(_records(spark, tables_dir))


def unknown_commodity_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade codes the classification does not know, with a repair hint."""
    return quality.unknown_commodity_codes(_records(spark, tables_dir), tables.commodity_codes(spark, tables_dir))


def commodity_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes delivered under more than one description."""
    return quality.commodity_name_conflicts(_records(spark, tables_dir))


def country_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Misspelled country values mapped to the country list."""
    return quality.country_name_variants(_records(spark, tables_dir), tables.country_areas(spark, tables_dir))


def unmatched_country_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country values that match no listed country."""
    return quality.unmatched_country_names(_records(spark, tables_dir), tables.country_areas(spark, tables_dir))


def total_row_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported totals against the sum of their detail records."""
    return quality.total_row_reconciliation(_records(spark, tables_dir))


def duplicate_content_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade content delivered under several record ids."""
    return quality.duplicate_content_groups(_records(spark, tables_dir))


def column_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each descriptive column decides each other one, and the rows that break the rule."""
    return dependencies.column_dependencies(_records(spark, tables_dir))


def column_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, empty strings, NaN and distinct values per column."""
    return quality.column_quality_profile(_records(spark, tables_dir))


def late_loaded_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per trade year loaded two or more years late."""
    return quality.late_loaded_rows(_records(spark, tables_dir))


def unit_mismatch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose unit differs from their code's usual unit."""
    return quality.unit_mismatch_summary(_records(spark, tables_dir), tables.commodity_codes(spark, tables_dir))


def category_mismatch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose category is missing or differs from their code's chapter label."""
    return quality.category_mismatch_summary(_records(spark, tables_dir), tables.commodity_codes(spark, tables_dir))


def clean_trade_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the cleaned detail table; return it."""
    out_dir = out_dir or job_folder(spark, "clean_trade_table")
    cleaned = quality.clean_trade_table(_records(spark, tables_dir), tables.country_areas(spark, tables_dir))
    return _write_table(spark, cleaned, out_dir)


def write_year_partitioned_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the records split by trade year; return the rows written per year partition."""
    out_dir = out_dir or job_folder(spark, "write_year_partitioned_table")
    # Rebalancing by year lets adaptive execution split a large year over several
    # tasks and merge small ones, so each year gets a few well-sized files rather
    # than one file per input task.
    records = _records(spark, tables_dir).hint("rebalance", "year")
    records.write.mode("overwrite").partitionBy("year").parquet(out_dir)
    stored = spark.read.schema(records.schema).parquet(out_dir)
    return stored.groupBy(F.col("year").cast("int").alias("year")).agg(F.count(F.lit(1)).alias("n_rows"))


# --- distributions, estimates and models ------------------------------------------------


def value_percentile_within_commodity_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each record's value stands among records of its code, flow and year."""
    return analytics.value_percentile_within_commodity_year(_records(spark, tables_dir))


def iterative_trimmed_mean_by_unit_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean value per unit and year after repeated three-sigma trimming."""
    return robust.iterative_trimmed_mean(_records(spark, tables_dir), ["unit", "year"], "trade_usd")


def robust_value_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records far from the median value of their code and unit."""
    return robust.robust_value_anomalies(_records(spark, tables_dir))


def approx_distinct_commodities_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct commodity codes per country."""
    return approx.approx_distinct_commodities_by_country(_records(spark, tables_dir))


def approx_value_quantiles_by_unit_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of values per unit and year."""
    return approx.approx_value_quantiles_by_unit_year(_records(spark, tables_dir))


def approx_frequent_commodities_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commodity codes with at least one percent of a year's rows."""
    return approx.frequent_commodities_by_year(_records(spark, tables_dir))


def stratified_sample_by_country(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """A random sample of about ``fraction`` of every country's rows, at least one each."""
    return approx.stratified_sample(_records(spark, tables_dir), "country", fraction, seed)


def commodity_hierarchy_export_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export value of every classified code, summed up its subtree."""
    codes = tables.commodity_codes(spark, tables_dir)
    return hierarchy.commodity_hierarchy_export_rollup(_records(spark, tables_dir), codes)


def quantity_per_kg_model_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity units per kilogram, learned per code and unit."""
    return models.quantity_per_kg_model(_records(spark, tables_dir))


def impute_missing_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing quantities filled from net weight."""
    return models.impute_missing_quantity(_records(spark, tables_dir))


def country_export_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries clustered by the category mix of their exports."""
    return models.country_export_profile_clusters(_records(spark, tables_dir))


def predict_category_from_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted category for records whose category is missing."""
    return models.predict_category_from_description(_records(spark, tables_dir))


def forecast_country_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-year export value per country from its yearly trend."""
    return models.forecast_country_exports(_records(spark, tables_dir))


def export_market_share_by_commodity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's ranked share of a code's yearly exports."""
    return analytics.export_market_share_by_commodity(_records(spark, tables_dir))


def unit_value_yoy_by_commodity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year change of value per unit of quantity."""
    return analytics.unit_value_yoy_by_commodity(_records(spark, tables_dir))


def revision_impact_by_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value changes the corrections in force make per country, year and flow."""
    return revisions.revision_impact_by_country_year(_records(spark, tables_dir), _revisions(spark, tables_dir))


def country_fitness_and_complexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries scored by the breadth and difficulty of their exports, codes by who exports them."""
    return complexity.fitness_and_complexity(_records(spark, tables_dir))


def export_opportunities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes that each country could export next, close to what it already does well."""
    details = quality.detail_rows(_records(spark, tables_dir))
    names = quality.canonical_countries(details, tables.country_areas(spark, tables_dir))
    used = revisions.dedupe_records(details, "country", "comm_code", "commodity", "flow", "trade_usd")
    cleaned = quality.with_canonical_names(used, names)
    repaired = code_repair.with_repaired_codes(cleaned, tables.commodity_codes(spark, tables_dir))
    known = repaired.where(F.col("repaired_code").isNotNull())
    return complexity.export_opportunities(known.select("country", "flow", "trade_usd", F.col("repaired_code").alias("comm_code")))


def trade_statistics_vintages(spark: SparkSession, tables_dir: str, first: int = 2002, last: int = 2023) -> DataFrame:
    """Trade figures as they stood at the start of each year from ``first`` to ``last``."""
    details = quality.detail_rows(_records(spark, tables_dir)).where(F.col("year").isNotNull())
    names = quality.canonical_countries(details, tables.country_areas(spark, tables_dir))
    used = revisions.dedupe_records(details, "year", "country", "flow", "trade_usd", "loaded_at")
    cleaned = quality.with_canonical_names(used, names)
    return revisions.statistics_vintages(cleaned, _revisions(spark, tables_dir), first, last)


def export_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly change of each country's export prices, apart from quantities."""
    return analytics.export_price_index(_records(spark, tables_dir))


def mirror_trade_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports as the seller reports them against imports as the buyer does."""
    return mirror.mirror_trade_comparison(
        tables.partner_trades(spark, tables_dir), tables.country_areas(spark, tables_dir)
    )


def reconciled_partner_trade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One agreed value for each trade that the seller, the buyer or both report."""
    return mirror.reconciled_trade(mirror_trade_comparison(spark, tables_dir))


def trade_blocs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's countries grouped around the trading hubs on which their exports depend."""
    return mirror.trade_blocs(reconciled_partner_trade(spark, tables_dir))


def repair_commodity_codes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store a valid commodity code and category for every record; return them."""
    out_dir = out_dir or job_folder(spark, "repair_commodity_codes")
    records = revisions.dedupe_records(_records(spark, tables_dir), "comm_code", "commodity")
    repaired = code_repair.with_repaired_codes(records, tables.commodity_codes(spark, tables_dir))
    columns = ["record_id", "comm_code", "repaired_code", F.col("repaired_category").alias("category"), "method"]
    return _write_table(spark, repaired.select(*columns), out_dir)


def publish_trade_statistics(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store yearly figures per country, flow and category from corrected, cleaned and
    repaired records, split by year; return them.  A rerun replaces the earlier figures.

    Corrections change values only, so records are filtered before they are corrected.
    """
    out_dir = out_dir or job_folder(spark, "publish_trade_statistics")
    details = quality.detail_rows(_records(spark, tables_dir)).where(F.col("year").isNotNull())
    names = quality.canonical_countries(details, tables.country_areas(spark, tables_dir))
    used = ("record_id", "year", "country", "flow", "comm_code", "commodity", "trade_usd", "weight_kg")
    corrected = revisions.apply_revisions(details, _revisions(spark, tables_dir), used)
    cleaned = quality.with_canonical_names(corrected, names)
    repaired = code_repair.with_repaired_codes(cleaned, tables.commodity_codes(spark, tables_dir))
    figures = aggregates.published_statistics(repaired.withColumnRenamed("repaired_category", "category"))
    figures.write.mode("overwrite").partitionBy("year").parquet(out_dir)
    return spark.read.schema(figures.schema).parquet(out_dir).select(*figures.columns)


def strict_file_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load only files without a faulty line, listing the refused ones; return the loaded rows."""
    out_dir = out_dir or job_folder(spark, "strict_file_load")
    loads.load_whole_files(tables.inbox_lines(spark, tables_dir), out_dir)
    return loads.read_whole_files(spark, out_dir)
