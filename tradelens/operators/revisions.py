"""Corrections to loaded records: the revision in force, the corrected table,
the table as of a moment, value histories and orphaned corrections.

A revision counts when its action, trimmed and lower-cased, is ``update`` or
``delete``.  Per record the latest ``revised_at`` wins, a tie going to the larger
``revision_id``; the winner is found with ``max`` over an ordered struct, a
map-side combinable aggregate, so records with many corrections are cheap.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.values import no_nan
from tradelens.operators.distribution import cumulative_counts
from tradelens.schema import RECORD_COLUMNS

UPDATE, DELETE = "update", "delete"
VALUE_COLUMNS = ("trade_usd", "weight_kg", "quantity")


def dedupe_records(records: DataFrame, *columns: str) -> DataFrame:
    """One row per ``record_id``, with ``columns`` (all by default).

    Rows that share an id are copies of one load.  Callers filter first and name the
    columns they use, so that only those are read and shuffled, once, by id.
    """
    if columns:
        records = records.select("record_id", *columns)
    return records.repartition("record_id").distinct()


def normalized_action() -> Column:
    """The revision action trimmed and lower-cased."""
    return F.lower(F.trim(F.col("action")))


def valid_revisions(revisions: DataFrame) -> DataFrame:
    """Revisions whose action is an update or a delete, with the action normalized."""
    return revisions.withColumn("action", normalized_action()).where(F.col("action").isin(UPDATE, DELETE))


def latest_revision_per_record(revisions: DataFrame) -> DataFrame:
    """The correction in force for each corrected record, with its number of valid corrections."""
    valid = valid_revisions(revisions)
    winner = F.max(
        F.struct("revised_at", "revision_id", "action", *VALUE_COLUMNS)
    ).alias("w")
    agg = valid.groupBy("record_id").agg(winner, F.count(F.lit(1)).alias("n_revisions"))
    return agg.select(
        "record_id",
        "w.revision_id",
        "w.action",
        *[F.col(f"w.{c}").alias(c) for c in VALUE_COLUMNS],
        "w.revised_at",
        "n_revisions",
    )


def apply_revisions(records: DataFrame, revisions: DataFrame, columns: tuple[str, ...] = RECORD_COLUMNS) -> DataFrame:
    """``columns`` of the records with their winning corrections applied: updates replace the three
    values (nulls included), deletes remove the record, others stay as loaded.

    Corrections of unknown records drop out in the left join.  The result does
    not depend on how often it is applied, since it always starts from the
    loaded records.
    """
    latest = latest_revision_per_record(revisions).select(
        "record_id", F.col("action").alias("_action"), *[F.col(c).alias(f"_new_{c}") for c in VALUE_COLUMNS]
    )
    used = dedupe_records(records, *[c for c in columns if c != "record_id"])
    joined = used.join(latest, "record_id", "left")
    kept = joined.where(F.col("_action").isNull() | (F.col("_action") != F.lit(DELETE)))
    cols = []
    for c in columns:
        if c in VALUE_COLUMNS:
            cols.append(F.when(F.col("_action") == F.lit(UPDATE), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return kept.select(*cols)


def records_as_of(records: DataFrame, revisions: DataFrame, as_of: str) -> DataFrame:
    """The corrected records as they stood at ``as_of`` (a timestamp literal)."""
    t = F.lit(as_of).cast("timestamp_ntz")
    return apply_revisions(records.where(F.col("loaded_at") <= t), revisions.where(F.col("revised_at") <= t))


def _vintage(time: Column) -> Column:
    """The first year at whose start ``time`` has passed or is reached."""
    return F.year(time - F.expr("interval 1 microsecond")) + 1


def statistics_vintages(cleaned: DataFrame, revisions: DataFrame, first: int, last: int) -> DataFrame:
    """Figures per year, country and flow as they stood at the start of each year from
    ``first`` to ``last``: vintage, year, country, flow, n_records, n_corrected, trade_usd.

    ``cleaned`` holds each record once, as loaded.  A record keeps its value from one vintage
    to the next unless a correction comes between, so its states, at most one per vintage,
    are summed by the span of vintages in which they hold, and only those sums are spread
    over the vintages.
    """
    at = F.greatest(_vintage(F.col("revised_at")), F.lit(first))
    newest = F.max(F.struct("revised_at", "revision_id", "action", "trade_usd")).alias("r")
    steps = valid_revisions(revisions).withColumn("since", at).where(F.col("since") <= last).groupBy("record_id", "since").agg(newest)
    state = F.struct("since", F.col("r.action").alias("action"), no_nan(F.col("r.trade_usd")).alias("usd"))
    steps = steps.groupBy("record_id").agg(F.sort_array(F.collect_list(state)).alias("steps"))
    loaded = F.struct(F.lit(first).alias("since"), F.lit(None).cast("string").alias("action"), F.col("trade_usd").alias("usd"))
    states = F.concat(F.array(loaded), F.coalesce("steps", F.array().cast("array<struct<since: int, action: string, usd: double>>")))
    spans = (
        cleaned.select("record_id", "year", "country", "flow", "trade_usd", _vintage(F.col("loaded_at")).alias("loaded"))
        .where((F.col("loaded") <= last) & F.col("year").isNotNull())
        .join(steps, "record_id", "left")
        .select("year", "country", "flow", "loaded", states.alias("states"))
        .select("year", "country", "flow", "loaded", "states", F.posexplode("states").alias("i", "state"))
        .select(
            "year",
            "country",
            "flow",
            "state.action",
            "state.usd",
            F.greatest("state.since", "loaded").alias("since"),
            F.coalesce(F.get("states", F.col("i") + 1)["since"] - 1, F.lit(last)).alias("until"),
        )
        .where((F.col("since") <= F.col("until")) & ~F.col("action").eqNullSafe(F.lit(DELETE)))
        .groupBy("year", "country", "flow", "since", "until")
        .agg(F.count(F.lit(1)).alias("n"), F.count("action").alias("updated"), F.sum("usd").alias("usd"))
    )
    return (
        spans.withColumn("vintage", F.explode(F.sequence("since", "until")))
        .groupBy("vintage", "year", "country", "flow")
        .agg(
            F.sum("n").alias("n_records"),
            F.sum("updated").alias("n_corrected"),
            F.coalesce(F.sum("usd"), F.lit(0.0)).alias("trade_usd"),
        )
    )


def record_value_history(records: DataFrame, revisions: DataFrame) -> DataFrame:
    """Each record's value versions as validity intervals.

    Version 0 is the load; each valid correction, in (revised_at, revision_id)
    order, starts the next version.  A version ends where the next begins.
    Version numbers are ranks computed by ``cumulative_counts``, and each
    version meets its successor through an equi-join on (record_id, version),
    so a record with very many corrections is still spread over many tasks.
    """
    loaded = dedupe_records(records, *VALUE_COLUMNS, "loaded_at").select(
        "record_id",
        F.lit(0).alias("version"),
        *VALUE_COLUMNS,
        F.lit(False).alias("deleted"),
        F.col("loaded_at").alias("valid_from"),
    )
    known = loaded.select("record_id")
    valid = (
        valid_revisions(revisions)
        .join(known, "record_id", "left_semi")
        .withColumn("_order", F.struct("revised_at", "revision_id"))
        .withColumn("_one", F.lit(1))
    )
    ranked = cumulative_counts(valid, ["record_id"], "_order", "_one")
    revised = ranked.select(
        "record_id",
        (F.col("n_below") + 1).cast("int").alias("version"),
        *[F.when(F.col("action") == F.lit(UPDATE), F.col(c)).alias(c) for c in VALUE_COLUMNS],
        (F.col("action") == F.lit(DELETE)).alias("deleted"),
        F.col("revised_at").alias("valid_from"),
    )
    versions = loaded.unionByName(revised)
    starts = versions.select("record_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return versions.join(starts, ["record_id", "version"], "left")


def orphan_revisions(records: DataFrame, revisions: DataFrame) -> DataFrame:
    """Corrections naming records the trade table does not hold."""
    return revisions.join(records.select("record_id"), "record_id", "left_anti").select(
        "revision_id", "record_id", "action", "revised_at"
    )


def revision_impact_by_country_year(records: DataFrame, revisions: DataFrame) -> DataFrame:
    """How much the corrections in force change each country's yearly value per flow."""
    latest = latest_revision_per_record(revisions).select(
        "record_id", F.col("action").alias("_action"), F.col("trade_usd").alias("_new_usd")
    )
    old = F.nanvl(F.col("trade_usd"), F.lit(None).cast("double"))
    new = F.nanvl(F.col("_new_usd"), F.lit(None).cast("double"))
    corrected = (
        F.when(F.col("_action") == F.lit(DELETE), F.lit(None).cast("double"))
        .when(F.col("_action") == F.lit(UPDATE), new)
        .otherwise(old)
    )
    joined = dedupe_records(records, "country", "year", "flow", "trade_usd").join(latest, "record_id", "left")
    agg = joined.groupBy("country", "year", "flow").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("_action") == F.lit(UPDATE), 1)).alias("n_updated"),
        F.count(F.when(F.col("_action") == F.lit(DELETE), 1)).alias("n_deleted"),
        F.coalesce(F.sum(old), F.lit(0.0)).alias("loaded_usd"),
        F.coalesce(F.sum(corrected), F.lit(0.0)).alias("corrected_usd"),
    )
    return agg.withColumn("delta_usd", F.col("corrected_usd") - F.col("loaded_usd"))
