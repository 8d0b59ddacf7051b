"""Laws of the correction jobs over the stored tables."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tradelens.operators import revisions
from tradelens.sources import tables


@pytest.fixture(scope="module")
def stored(spark):
    folder = tables_dir("sf0.01")
    return tables.trade_records(spark, folder), tables.trade_revisions(spark, folder)


def same_bag(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_as_of_after_everything_equals_apply(stored):
    records, revs = stored
    assert same_bag(revisions.records_as_of(records, revs, "2100-01-01 00:00:00"), revisions.apply_revisions(records, revs))


def test_applying_twice_changes_nothing(stored):
    records, revs = stored
    once = revisions.apply_revisions(records, revs)
    assert same_bag(revisions.apply_revisions(once, revs), once)


def test_history_chains_versions(stored):
    records, revs = stored
    history = revisions.record_value_history(records, revs).cache()
    assert history.where("version = 0").count() == records.select("record_id").distinct().count()
    last = history.groupBy("record_id").agg(F.max("version").alias("v"))
    open_ended = history.where(F.col("valid_to").isNull()).select("record_id", F.col("version").alias("v"))
    assert same_bag(last, open_ended)
    # The values of each record's last version are those of the corrected table.
    final = history.join(last, ["record_id"]).where(F.col("version") == F.col("v")).where(~F.col("deleted"))
    applied = revisions.apply_revisions(records, revs)
    cols = ["record_id", "trade_usd", "weight_kg", "quantity"]
    assert same_bag(final.select(*cols).na.fill(-1.0), applied.select(*cols).na.fill(-1.0))


def test_latest_revision_is_latest(stored):
    _, revs = stored
    latest = revisions.latest_revision_per_record(revs)
    valid = revisions.valid_revisions(revs)
    later = valid.alias("v").join(latest.alias("l"), "record_id").where(
        (F.col("v.revised_at") > F.col("l.revised_at"))
        | ((F.col("v.revised_at") == F.col("l.revised_at")) & (F.col("v.revision_id") > F.col("l.revision_id")))
    )
    assert later.count() == 0
