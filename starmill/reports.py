"""Registry of entry points that can be run by name: tables, checks, profiles, reports, merges and streams."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from starmill.analytics import (
    breakdowns,
    customers,
    dashboard,
    measures,
    products,
    rankings,
    trends,
)
from starmill.jobs import history, merges, restatement, stable_star
from starmill.models import clusters, forecast, repeat_purchase
from starmill.plans import gold, silver
from starmill.quality import checks, duplicates, integrity, links, profiles, report
from starmill.streaming import customers as customer_streams
from starmill.streaming import ingest
from starmill.streaming import sales as sales_streams

Query = Callable[..., DataFrame]


def _collect_entry_points(*modules: ModuleType) -> dict[str, Query]:
    """Return the modules' public functions whose first parameters are `spark` and `source`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


TABLES = _collect_entry_points(silver, gold)
QUALITY = _collect_entry_points(checks, links, integrity, report, profiles, duplicates)
ANALYTICS = _collect_entry_points(
    measures, breakdowns, rankings, trends, customers, products, dashboard
)
MODELS = _collect_entry_points(clusters, forecast, repeat_purchase)
REPORTS = {**TABLES, **QUALITY, **ANALYTICS, **MODELS}

MERGES = _collect_entry_points(merges, history, restatement, stable_star)
STREAMS = _collect_entry_points(ingest, customer_streams, sales_streams)
