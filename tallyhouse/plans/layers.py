"""A layer is a set of named tables: the warehouse or the mart, either stored or derived on the fly."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame

from tallyhouse.sources.store import Store
from tallyhouse.sources.stored_table import StoredTable


class Layer(Mapping[str, DataFrame]):
    """Maps table names to DataFrames. Each is built on first access, so a report plans only the tables it uses."""

    def __init__(self, **builders: Callable[[], DataFrame]):
        self._builders = {name: cache(builder) for name, builder in builders.items()}
        self._stored: dict[str, Callable[[], StoredTable]] = {}

    @classmethod
    def stored(cls, store: Store, layer_name: str, table_names: Iterable[str]) -> Layer:
        table_getters = {
            name: cache(partial(store.table, layer_name, name)) for name in table_names
        }
        layer = cls(
            **{name: partial(_read, table) for name, table in table_getters.items()}
        )
        layer._stored = table_getters
        return layer

    def known_row_count(self, name: str) -> int | None:
        """Return a stored table's row count without scanning it, or ``None`` if the table is not stored."""
        return self._stored[name]().row_count if name in self._stored else None

    def replacing(self, **tables: DataFrame) -> Layer:
        """Return a copy of this layer with the given tables replaced."""
        layer = Layer(
            **{**self._builders, **{name: partial(tables.get, name) for name in tables}}
        )
        layer._stored = {
            name: table for name, table in self._stored.items() if name not in tables
        }
        return layer

    def __getitem__(self, name: str) -> DataFrame:
        return self._builders[name]()

    def __iter__(self) -> Iterator[str]:
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


def _read(table: Callable[[], StoredTable]) -> DataFrame:
    return table().read()
