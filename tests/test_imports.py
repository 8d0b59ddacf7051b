"""Every module imports without a running Spark session."""

import importlib
import pkgutil

import tradelens


def test_all_modules_import():
    names = [m.name for m in pkgutil.walk_packages(tradelens.__path__, "tradelens.")]
    assert "tradelens.plans.jobs" in names and "tradelens.streaming.jobs" in names
    for name in names:
        importlib.import_module(name)


def test_every_reference_sql_names_a_job():
    from tradelens.plans import jobs
    from tradelens.plans.sql import available

    assert all(hasattr(jobs, name) for name in available())
