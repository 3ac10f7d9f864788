"""Named query discovery and Spark SQL view registration for tables and datasets."""

import inspect
from collections.abc import Callable
from datetime import datetime
from importlib import import_module

from pyspark.sql import DataFrame

from tallyhouse.plans.mart import FACT_TABLE, derive_mart, read_stored_mart
from tallyhouse.plans.warehouse import open_warehouse
from tallyhouse.reports import datasets, users
from tallyhouse.sources.ledger import LOADS, VIOLATIONS
from tallyhouse.sources.store import MART, Store
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.streaming import live_totals
from tallyhouse.streaming.alerts import ErrorBurstMonitor

_QUERY_PACKAGES = ("plans", "streaming", "reports", "risk")


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the ``queries`` modules by name. Each takes a session and a data directory."""
    modules = (
        import_module(f"tallyhouse.{package}.queries") for package in _QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def register_views(store: Store, as_of: datetime) -> list[str]:
    """Register source, warehouse (``dwh_*``) and mart tables and datasets as temp views, and return the view names."""
    warehouse = open_warehouse(store)
    mart = (
        read_stored_mart(store)
        if store.table(MART, FACT_TABLE).exists
        else derive_mart(warehouse, as_of)
    )
    views = {
        **{name: store[name] for name in SCHEMAS if name in store},
        **{f"dwh_{name}": table for name, table in warehouse.items()},
        **mart,
        "view_currency_status": datasets.currency_status_view(mart),
        "view_client": datasets.client_view(mart),
        "view_transactions": datasets.transactions_view(warehouse),
        "view_violations": datasets.violations_view(warehouse, store[VIOLATIONS]),
        "view_loads": datasets.loads_view(store[LOADS], store["source_systems"]),
        "view_net_flow": users.net_flow(mart, as_of),
        "live_hourly_volume": live_totals.hourly_volume(store).read(),
        "live_net_flow": live_totals.net_flow(store).read(),
        "live_error_bursts": ErrorBurstMonitor(store).bursts(),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
